-- uses: account_history
WITH lost AS (
    SELECT account_id FROM hashed_account_events
    WINDOW in_order AS (PARTITION BY account_id ORDER BY event_ts NULLS FIRST, event_seq)
    QUALIFY state_hash = lag(state_hash) OVER in_order
        AND customer_id IS DISTINCT FROM lag(customer_id) OVER in_order
)
SELECT * FROM (
    SELECT account_id, count(*) AS versions, count(*) - count(valid_from) AS undated_versions,
           count(*) FILTER (valid_from = valid_to) AS zero_length_versions,
           count(*) FILTER (current_flag) AS current_versions,
           (SELECT count(*) FROM lost WHERE lost.account_id IS NOT DISTINCT FROM h.account_id)
               AS lost_owner_changes
    FROM account_history h GROUP BY account_id
)
WHERE undated_versions + zero_length_versions + lost_owner_changes > 0 OR current_versions <> 1
