-- uses: raw_trade_lines
SELECT * EXCLUDE (source_name, named),
       array_to_string(list_sort(list_distinct([
           name FOR name IN named
           IF name NOT IN ('trade_id', 'account_id', 'symbol', 'side', 'quantity', 'price',
                           'trade_ts', 'currency', 'venue', 'settlement_date', 'execution_algo')
       ])), ',') AS unknown_fields
FROM raw_trade_lines
