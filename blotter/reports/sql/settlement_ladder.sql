-- uses: bookable_trades
SELECT *, sum(net_due) FILTER (settlement_date IS NOT NULL) OVER (
    PARTITION BY account_id, currency ORDER BY settlement_date NULLS FIRST) AS cumulative_due
FROM (
    SELECT account_id, currency, settlement_date, count(*) AS trade_count,
           count(*) FILTER (settlement_date < trade_date) AS backdated_count,
           sum(if(side = 'BUY', notional, 0)) AS payable,
           sum(if(side = 'SELL', notional, 0)) AS receivable, sum(signed_notional) AS net_due
    FROM bookable_trades GROUP BY ALL
)
