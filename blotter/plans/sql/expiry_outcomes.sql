-- uses: visible_loads
SELECT batch_id,
       CASE WHEN operation IS NULL THEN 'UNCOMMITTED'
            WHEN batch_id IN (
                SELECT batch_id FROM visible_loads
                WHERE version IN (SELECT batch_id FROM load_log ORDER BY batch_id DESC LIMIT 30))
            THEN 'KEPT' ELSE 'EXPIRED' END AS outcome,
       coalesce(stored, 0) AS rows_before
FROM load_log
FULL JOIN (SELECT batch_id, count(*) AS stored FROM trade_events GROUP BY ALL) USING (batch_id)
