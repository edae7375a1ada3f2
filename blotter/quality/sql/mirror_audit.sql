SELECT check_name, source_table, 'trade_mirror' AS target_table,
       if(passed, 'PASS', 'FAIL') AS status, metric_value, details
FROM (
    SELECT (SELECT count(*) FROM trade_events) AS original, count(*) AS copied,
           (SELECT count(*)
            FROM (SELECT 1 FROM trade_mirror GROUP BY source_seq HAVING count(*) > 1)) AS repeated,
           count(*) - count(account_id) AS missing
    FROM trade_mirror
), LATERAL (VALUES
    ('row_count_match', 'trade_events', original = copied, format('{}:{}', original, copied),
     format('source_count={}, target_count={}', original, copied)),
    ('primary_key_duplicates', 'trade_mirror', repeated = 0, repeated::VARCHAR,
     'duplicate_key_count=' || repeated),
    ('null_threshold', 'trade_mirror', 100 * missing <= copied,
     (coalesce((2000000 * missing + copied) // nullif(2 * copied, 0), 0) * 0.000001)::VARCHAR,
     format('column=account_id, nulls={}, rows={}', missing, copied))
) checks(check_name, source_table, passed, metric_value, details)
