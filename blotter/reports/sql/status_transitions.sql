-- uses: account_history
WITH spells AS (
    SELECT account_id, status, valid_from FROM account_history
    WHERE account_id IS NOT NULL AND valid_from < coalesce(valid_to, 'infinity')
    QUALIFY [status] IS DISTINCT FROM
        lag([status]) OVER (PARTITION BY account_id ORDER BY valid_from)
)
SELECT status AS from_status, to_status, count(*) AS transitions,
       count(DISTINCT account_id) AS accounts, avg(dwell) AS avg_dwell_seconds,
       max(dwell) AS max_dwell_seconds
FROM (
    SELECT *, lead(status) OVER in_order AS to_status,
           (epoch_us(lead(valid_from) OVER in_order) - epoch_us(valid_from)) / 1e6 AS dwell
    FROM spells WINDOW in_order AS (PARTITION BY account_id ORDER BY valid_from)
)
WHERE dwell IS NOT NULL
GROUP BY ALL
