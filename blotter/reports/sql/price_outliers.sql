-- uses: dated_trades
SELECT trade_id, symbol, currency, trade_date, price,
       quantile_disc(price, 0.5) OVER peers AS median_price, count(*) OVER peers AS peer_count
FROM dated_trades
WHERE symbol IS NOT NULL AND price IS NOT NULL AND trade_ts IS NOT NULL
WINDOW peers AS (PARTITION BY symbol, currency, trade_date)
QUALIFY peer_count >= 5 AND abs(price - median_price)::DECIMAL(38, 4) * 5 > median_price
