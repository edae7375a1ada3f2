-- uses: refined_trades
SELECT * EXCLUDE (source_file, source_name, batch_id, source_seq) REPLACE (
    CASE WHEN ingestion_ts >= '2026-03-15 00:00:00+00' THEN execution_algo END AS execution_algo)
FROM refined_trades
