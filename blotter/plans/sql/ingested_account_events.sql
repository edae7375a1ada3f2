-- uses: parsed_lines
SELECT object ->> 'account_id' AS account_id, object ->> 'customer_id' AS customer_id,
       object ->> 'status' AS status, object ->> 'region' AS region,
       object ->> 'credit_limit' AS credit_limit, object ->> 'risk_score' AS risk_score,
       object ->> 'event_ts' AS event_ts,
       CASE WHEN object IS NULL THEN payload END AS corrupt_record, source_file, source_name
FROM parsed_lines
WHERE feed = 'accounts'
