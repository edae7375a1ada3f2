-- uses: opening_events
SELECT account_id, customer_id, status, region, credit_limit, risk_score, event_ts AS valid_from,
       lead(event_ts) OVER in_order AS valid_to,
       lead(event_ts) OVER in_order IS NULL AS current_flag, state_hash
FROM opening_events
WINDOW in_order AS (PARTITION BY account_id ORDER BY event_ts NULLS FIRST, event_seq)
