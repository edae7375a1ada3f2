-- uses: typed_trades, visible_loads
SELECT * EXCLUDE (execution_algo, source_file, source_name) FROM typed_trades
WHERE batch_id IN (
    SELECT batch_id FROM visible_loads
    WHERE version = (
        SELECT max(batch_id) FROM load_log WHERE committed_at <= '2026-02-01 00:00:00+00'))
