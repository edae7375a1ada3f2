-- uses: parsed_lines
SELECT source_name, source_file, count(*) AS row_count, count(*) - count(object) AS corrupt_count,
       count(DISTINCT object ->> if(feed = 'trades', 'trade_id', 'account_id')) AS distinct_ids
FROM parsed_lines
GROUP BY ALL
