-- uses: valid_trades, account_history
WITH spells AS (
    SELECT account_id, status, valid_from AS blocked_from,
           lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS blocked_until
    FROM (
        SELECT * FROM account_history
        WHERE valid_from < coalesce(valid_to, 'infinity')
        WINDOW in_order AS (PARTITION BY account_id ORDER BY valid_from)
        QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
    )
)
SELECT s.account_id, status, blocked_from, blocked_until, count(*) AS trade_count,
       sum(notional) AS gross_notional, min(trade_ts) AS first_trade_ts,
       max(trade_ts) AS last_trade_ts
FROM spells s
JOIN valid_trades t
  ON t.account_id = s.account_id
 AND blocked_from <= trade_ts AND trade_ts < coalesce(blocked_until, 'infinity')
WHERE status IN ('SUSPENDED', 'CLOSED')
GROUP BY ALL
