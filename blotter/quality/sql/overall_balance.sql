-- uses: refined_trades
SELECT 'balance_validation' AS check_name, 'silver.trades' AS source_table,
       'silver.trades' AS target_table, if(sum(signed_notional) = 0, 'PASS', 'WARN') AS status,
       sum(signed_notional)::VARCHAR AS metric_value
FROM refined_trades
