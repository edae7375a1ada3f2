WITH counted AS (
    SELECT column_name, value, coalesce(n, 0) AS n,
           column_name NOT IN ('quantity', 'price') AS is_text
    FROM unnest(['trade_id', 'account_id', 'symbol', 'side', 'quantity', 'price', 'trade_ts',
                 'currency', 'venue', 'settlement_date', 'execution_algo']) fields(column_name)
    LEFT JOIN (
        SELECT column_name, value, count(*) AS n
        FROM (SELECT COLUMNS(*)::VARCHAR FROM trade_events)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
        GROUP BY ALL
    ) USING (column_name)
)
SELECT column_name, sum(n)::BIGINT AS row_count, sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       count(value) AS distinct_count, max(if(value IS NULL, 0, n)) AS top_count,
       if(is_text, sum(if(regexp_full_match(value, ' *'), n, 0)), NULL)::BIGINT AS blank_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM counted
GROUP BY column_name, is_text
