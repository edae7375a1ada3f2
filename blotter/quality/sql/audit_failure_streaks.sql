SELECT check_name, source_table, target_table, min(audit_ts) AS first_ts, max(audit_ts) AS last_ts,
       count(*) AS run_count, recovered_at
FROM (
    SELECT *, min(audit_ts) FILTER (NOT bad) OVER (
        PARTITION BY check_name, source_table, target_table ORDER BY audit_ts DESC) AS recovered_at
    FROM (SELECT check_name, source_table, target_table, audit_ts, bool_or(status <> 'PASS') AS bad
          FROM audit_history GROUP BY ALL)
)
WHERE bad
GROUP BY ALL
