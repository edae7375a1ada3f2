-- uses: parsed_lines
SELECT source_file, line_no, object ->> 'trade_id' AS trade_id,
       TRY_CAST(object ->> '$.fees.clearing' AS DECIMAL(18, 2)) AS clearing_fee,
       TRY_CAST(object ->> '$.fees.waived' AS BOOLEAN) AS fee_waived,
       TRY_CAST(object ->> 'urgent' AS BOOLEAN) AS urgent, object ->> 'tier' AS tier
FROM parsed_lines
WHERE feed = 'trades'
