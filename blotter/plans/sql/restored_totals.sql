-- uses: typed_trades, visible_loads
SELECT timezone('UTC', trade_ts)::DATE AS trade_date, validation_status, count(*) AS row_count,
       sum(signed_notional) AS net_signed_notional, version AS restored_version
FROM typed_trades JOIN visible_loads USING (batch_id)
WHERE version = coalesce(
    (SELECT max(batch_id) FROM load_log
     WHERE batch_id < (SELECT max(batch_id) FROM load_log WHERE operation = 'overwrite')),
    (SELECT max(batch_id) FROM load_log))
GROUP BY ALL
