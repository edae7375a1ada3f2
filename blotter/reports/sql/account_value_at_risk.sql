-- uses: bookable_trades
WITH counted AS (
    SELECT * FROM bookable_trades WHERE trade_date <= '2026-03-31'
), moves AS (
    SELECT symbol, currency, trade_date,
           middle - lag(middle) OVER (PARTITION BY symbol, currency ORDER BY trade_date) AS change
    FROM (SELECT symbol, currency, trade_date,
                 list(price ORDER BY price)[(count(*) + 1) // 2] AS middle
          FROM counted GROUP BY ALL)
), books AS (
    SELECT account_id, symbol, currency,
           sum(if(side = 'BUY', quantity, -quantity))::DECIMAL(20, 0) AS held
    FROM counted GROUP BY ALL HAVING held <> 0
), scenarios AS (
    SELECT account_id, b.currency, scenario, count(*) AS holdings,
           greatest(-sum(held * coalesce(change, 0)), 0) AS loss
    FROM (SELECT *, DATE '2026-03-31' - unnest(range(40))::INTEGER AS scenario FROM books) b
    LEFT JOIN moves m
      ON m.symbol = b.symbol AND m.currency IS NOT DISTINCT FROM b.currency
     AND m.trade_date = scenario
    GROUP BY ALL
)
SELECT account_id, currency, holdings, round(list(loss ORDER BY loss DESC)[2], 2) AS value_at_risk,
       round(max(loss), 2) AS worst_loss
FROM scenarios
GROUP BY ALL
