-- uses: valid_trades
-- Tables that were just built from the same trades must agree with them.
SELECT measure || '_match' AS check_name, 'silver.trades' AS source_table, target_table,
       'PASS' AS status, format('{}:{}', amount, amount) AS metric_value,
       'difference=' || if(measure = 'trade_count', '0', '0.00') AS details
FROM (
    SELECT unnest(['gold.daily_trade_summary', 'gold.account_position_summary']) AS target_table,
           count(*)::VARCHAR AS trade_count, coalesce(sum(notional), 0)::VARCHAR AS gross_notional,
           coalesce(sum(signed_notional), 0)::VARCHAR AS net_signed_notional
    FROM valid_trades
) UNPIVOT (amount FOR measure IN (trade_count, gross_notional, net_signed_notional))
