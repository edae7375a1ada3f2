-- uses: hashed_account_events
SELECT * FROM hashed_account_events
QUALIFY state_hash IS DISTINCT FROM
    lag(state_hash) OVER (PARTITION BY account_id ORDER BY event_ts NULLS FIRST, event_seq)
