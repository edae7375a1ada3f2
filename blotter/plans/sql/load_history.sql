-- uses: visible_loads
SELECT committed_at, l.batch_id AS snapshot_id,
       (SELECT max(batch_id) FROM load_log p WHERE p.batch_id < l.batch_id) AS parent_id, operation,
       (SELECT count(*) FROM trade_events e WHERE e.batch_id = l.batch_id) AS added_rows,
       (SELECT count(*) FROM trade_events JOIN visible_loads USING (batch_id)
        WHERE version = l.batch_id) AS total_rows
FROM load_log l
