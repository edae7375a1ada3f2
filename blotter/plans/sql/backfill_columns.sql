-- uses: raw_trade_lines
SELECT source_file, line_no, trade_id,
       CASE WHEN bool_or('currency' IN named) OVER file THEN r.currency ELSE 'USD' END AS currency,
       CASE WHEN bool_or('venue' IN named) OVER file THEN r.venue ELSE 'UNKNOWN' END AS venue,
       settlement_date,
       coalesce(r.currency, 'USD') AS currency_filled, coalesce(r.venue, 'UNKNOWN') AS venue_filled,
       to_timestamp(0) AS ingestion_ts
FROM raw_trade_lines r
WHERE corrupt_record IS NULL
WINDOW file AS (PARTITION BY source_file)
