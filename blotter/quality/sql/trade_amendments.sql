-- uses: typed_trades
SELECT trade_id, ingestion_ts, source_seq, term, lag(new_value) OVER in_order AS old_value,
       new_value
FROM (
    SELECT DISTINCT trade_id, ingestion_ts, source_seq, account_id, symbol, side,
           quantity::VARCHAR AS quantity, price::VARCHAR AS price,
           timezone('UTC', trade_ts)::VARCHAR AS trade_ts
    FROM typed_trades
    WHERE trade_id IS NOT NULL
) UNPIVOT INCLUDE NULLS (
    new_value FOR term IN (account_id, symbol, side, quantity, price, trade_ts))
WINDOW in_order AS (PARTITION BY trade_id, term ORDER BY ingestion_ts, source_seq)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
