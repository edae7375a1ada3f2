-- uses: dated_trades
SELECT symbol, currency, trade_date, first(price ORDER BY trade_ts, source_seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_ts, source_seq) AS close_price,
       (((sum(quantity::DECIMAL(20, 0) * price) * 20000)::HUGEINT + sum(quantity))
           // (2 * sum(quantity)) * 0.0001)::DECIMAL(18, 4) AS vwap,
       TRY_CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS trade_count
FROM dated_trades
WHERE symbol IS NOT NULL AND notional IS NOT NULL AND trade_ts IS NOT NULL
GROUP BY ALL
