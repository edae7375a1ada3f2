SELECT key_columns, 'primary_key_duplicates' AS check_name, name AS source_table,
       name AS target_table, if(n = 0, 'PASS', 'FAIL') AS status, n::VARCHAR AS metric_value,
       'duplicate_key_count=' || n AS details
FROM (
    SELECT 'trade_id' AS key_columns, 'trade_events' AS name, count(*) AS n
    FROM (SELECT 1 FROM trade_events GROUP BY trade_id HAVING count(*) > 1)
    UNION ALL SELECT 'source_seq', 'trade_events', count(*)
    FROM (SELECT 1 FROM trade_events GROUP BY source_seq HAVING count(*) > 1)
    UNION ALL SELECT 'account_id,event_ts', 'account_events', count(*)
    FROM (SELECT 1 FROM account_events GROUP BY account_id, event_ts HAVING count(*) > 1)
    UNION ALL SELECT 'event_seq', 'account_events', count(*)
    FROM (SELECT 1 FROM account_events GROUP BY event_seq HAVING count(*) > 1)
)
