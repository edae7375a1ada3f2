-- uses: typed_account_events
SELECT account_id, customer_id, event_ts AS valid_from, lead(event_ts) OVER in_order AS valid_to,
       lead(event_ts) OVER in_order IS NULL AS current_flag
FROM (
    SELECT * FROM typed_account_events
    WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY customer_id IS DISTINCT FROM
        lag(customer_id) OVER (PARTITION BY account_id ORDER BY event_ts, event_seq)
)
WINDOW in_order AS (PARTITION BY account_id ORDER BY event_ts, event_seq)
