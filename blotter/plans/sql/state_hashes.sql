-- uses: hashed_account_events
SELECT event_seq, account_id, status, region, credit_limit, risk_score, state_hash
FROM hashed_account_events
