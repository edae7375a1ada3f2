-- uses: typed_trades
WITH ticks AS (
    SELECT *, trade_ts > lag(trade_ts) OVER (PARTITION BY account_id ORDER BY trade_ts)
                         + INTERVAL 5 MINUTE AS after_gap
    FROM (SELECT DISTINCT account_id, trade_id, trade_ts FROM typed_trades
          WHERE validation_status = 'VALID' AND account_id IS NOT NULL AND trade_ts IS NOT NULL)
)
SELECT account_id, min(trade_ts) AS first_ts, max(trade_ts) AS last_ts, count(*) AS tick_count
FROM (SELECT *,
             count(*) FILTER (after_gap) OVER (PARTITION BY account_id ORDER BY trade_ts) AS burst
      FROM ticks)
GROUP BY account_id, burst
HAVING count(*) >= 5
