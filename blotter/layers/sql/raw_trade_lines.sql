-- uses: parsed_lines
SELECT object ->> 'trade_id' AS trade_id, object ->> 'account_id' AS account_id,
       object ->> 'symbol' AS symbol, object ->> 'side' AS side, object ->> 'quantity' AS quantity,
       object ->> 'price' AS price, object ->> 'trade_ts' AS trade_ts,
       object ->> 'currency' AS currency, object ->> 'venue' AS venue,
       object ->> 'settlement_date' AS settlement_date,
       object ->> 'execution_algo' AS execution_algo,
       CASE WHEN object IS NULL THEN payload END AS corrupt_record,
       source_file, source_name, line_no, json_keys(object) AS named
FROM parsed_lines
WHERE feed = 'trades'
