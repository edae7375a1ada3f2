-- uses: typed_trades
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', trade_ts))) AS window_start, symbol,
       count(*) AS trade_count, TRY_CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(notional) AS gross_notional
FROM (
    FROM typed_trades
    WHERE validation_status = 'VALID'
      AND trade_ts BETWEEN ingestion_ts - INTERVAL 48 HOUR AND ingestion_ts + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ingestion_ts, source_seq) = 1
)
GROUP BY ALL
