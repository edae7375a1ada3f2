-- uses: parsed_lines
SELECT feed, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT (source_file, line_no)) AS line_count,
       count(DISTINCT source_file) AS file_count,
       min(source_file) AS first_file, max(source_file) AS last_file,
       if(feed = 'trades',
          key IN ('trade_id', 'account_id', 'symbol', 'side', 'quantity', 'price', 'trade_ts',
                  'currency', 'venue', 'settlement_date', 'execution_algo'),
          key IN ('account_id', 'customer_id', 'status', 'region', 'credit_limit', 'risk_score',
                  'event_ts')) AS is_known
FROM parsed_lines, LATERAL json_each(object)
GROUP BY ALL
