-- uses: opening_events
SELECT event_seq, account_id, customer_id, status, region, credit_limit, risk_score, event_ts
FROM opening_events
