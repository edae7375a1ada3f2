-- uses: refined_trades
SELECT e.batch_id, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (r.source_seq IS NULL AND e.trade_id IS NOT NULL) AS superseded_rows,
       count(*) FILTER (r.source_seq IS NULL AND e.trade_id IS NULL) AS dropped_null_ids,
       count(*) FILTER (validation_status <> 'VALID') AS invalid_rows,
       count(*) FILTER (validation_status = 'VALID') AS valid_rows,
       coalesce(sum(notional) FILTER (validation_status = 'VALID'), 0) AS valid_notional
FROM (SELECT batch_id, source_seq, trade_id, count(*) AS copies FROM trade_events GROUP BY ALL) e
LEFT JOIN refined_trades r ON r.source_seq = e.source_seq
GROUP BY ALL
