-- uses: dated_trades
SELECT trade_date, symbol, side, currency, count(*) AS trade_count,
       TRY_CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(notional) AS gross_notional,
       sum(signed_notional) AS net_signed_notional,
       (((sum(price) * 20000)::HUGEINT + count(price)) // (2 * count(price)) * 0.0001)
           ::DECIMAL(18, 4) AS avg_price
FROM dated_trades
GROUP BY ALL
