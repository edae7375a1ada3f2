SELECT *, 'USD' AS currency, 'UNKNOWN' AS venue, NULL::VARCHAR AS settlement_date,
       to_timestamp(0) AS ingestion_ts
FROM trade_mirror
