-- uses: times_read
SELECT trade_id, account_id, symbol, side, quantity, price, trade_ts, currency, venue,
       settlement_date,
       TRY_CAST(round(quantity::DECIMAL(20, 0) * price, 2) AS DECIMAL(18, 2)) AS notional,
       CASE WHEN side = 'BUY' THEN notional ELSE -notional END AS signed_notional,
       CASE WHEN trade_id IS NULL THEN 'INVALID_MISSING_TRADE_ID'
            WHEN quantity <= 0 THEN 'INVALID_QUANTITY'
            WHEN price <= 0 THEN 'INVALID_PRICE'
            WHEN side NOT IN ('BUY', 'SELL') THEN 'INVALID_SIDE'
            ELSE 'VALID' END AS validation_status,
       ingestion_ts, execution_algo, source_file, source_name, batch_id, source_seq
FROM (
    SELECT e.* REPLACE (
        TRY_CAST(price::VARCHAR AS DECIMAL(18, 4)) AS price,
        instant AS trade_ts,
        TRY_CAST(regexp_extract(settlement_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS settlement_date)
    FROM trade_events e LEFT JOIN times_read ON spelling = e.trade_ts
)
