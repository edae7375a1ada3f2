SELECT batch_id, 'row_count_match' AS check_name, 'trade_events' AS source_table,
       'trade_mirror' AS target_table, if(s = t, 'PASS', 'FAIL') AS status,
       format('{}:{}', s, t) AS metric_value,
       format('source_count={}, target_count={}', s, t) AS details
FROM (
    SELECT batch_id, count(*) FILTER (original) AS s, count(*) FILTER (NOT original) AS t
    FROM (SELECT batch_id, true AS original FROM trade_events
          UNION ALL SELECT batch_id, false FROM trade_mirror)
    GROUP BY ALL
)
