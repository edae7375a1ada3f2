-- uses: daily_trade_summary, trades_loaded_before_march
WITH started AS (
    SELECT timezone('UTC', trade_ts)::DATE, symbol, side, currency, count(*),
           TRY_CAST(sum(quantity) AS BIGINT), sum(notional), sum(signed_notional),
           (((sum(price) * 20000)::HUGEINT + count(price)) // (2 * count(price)) * 0.0001)
               ::DECIMAL(18, 4)
    FROM trades_loaded_before_march
    WHERE validation_status = 'VALID'
    GROUP BY ALL
)
SELECT *, true AS changed FROM (FROM daily_trade_summary EXCEPT FROM started)
UNION ALL
SELECT *, false FROM (FROM daily_trade_summary INTERSECT FROM started)
