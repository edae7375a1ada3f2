-- uses: daily_price_bars
SELECT *, 10000 * slippage_cost::DOUBLE / benchmark_value AS slippage_bps
FROM (
    SELECT venue, execution_algo, t.currency, count(*) AS trade_count,
           sum(if(side = 'BUY', quantity, -quantity)::DECIMAL(20, 0) * (price - vwap))
               AS slippage_cost,
           sum(quantity::DECIMAL(20, 0) * vwap) AS benchmark_value
    FROM dated_trades t
    JOIN daily_price_bars b ON b.symbol = t.symbol AND b.trade_date = t.trade_date
                           AND b.currency IS NOT DISTINCT FROM t.currency
    WHERE side IS NOT NULL AND notional IS NOT NULL
    GROUP BY ALL
)
