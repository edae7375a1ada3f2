-- uses: refined_trades
SELECT column_name, 'null_threshold' AS check_name, 'silver.trades' AS source_table,
       'silver.trades' AS target_table,
       if(n * 100 <= if(column_name IN ('trade_id', 'currency'), 0, r), 'PASS', 'FAIL') AS status,
       (if(r = 0, 0, (2000000 * n + r) // (2 * r)) * 0.000001)::VARCHAR AS metric_value,
       format('column={}, nulls={}, rows={}', column_name, n, r) AS details
FROM (
    SELECT count(*) AS r, count(*) - count(COLUMNS([
        'trade_id', 'account_id', 'symbol', 'side', 'quantity', 'price', 'trade_ts', 'currency',
        'venue', 'settlement_date', 'execution_algo']))
    FROM refined_trades
) UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (r))))
