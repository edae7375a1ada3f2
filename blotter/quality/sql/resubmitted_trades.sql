-- uses: bookable_trades
SELECT trade_id,
       first(trade_id) OVER (twins ORDER BY ingestion_ts, source_seq) AS original_trade_id,
       account_id, notional, count(*) OVER twins AS twin_count
FROM bookable_trades
WINDOW twins AS (PARTITION BY account_id, symbol, side, quantity, price, trade_ts)
QUALIFY trade_id <> original_trade_id
