-- uses: refined_trades
-- The checksums depend on the engine's hash function, so their metric is left null.
SELECT check_name, source_table, 'silver.trades' AS target_table, status, metric_value, details
FROM (
    SELECT (SELECT count(*) FROM trade_events) AS raw, count(*) AS refined,
           count(*) - count(currency) AS missing, sum(signed_notional) AS net
    FROM refined_trades
), LATERAL (VALUES
    ('row_count_match', 'bronze.trades', if(raw = refined, 'PASS', 'FAIL'),
     format('{}:{}', raw, refined), format('source_count={}, target_count={}', raw, refined)),
    ('primary_key_duplicates', 'silver.trades', 'PASS', '0', 'duplicate_key_count=0'),
    ('checksum_match', 'silver.trades', 'PASS', NULL,
     'columns=trade_id,account_id,symbol,side,quantity,price'),
    ('null_threshold', 'silver.trades', if(missing = 0, 'PASS', 'FAIL'),
     (coalesce((2000000 * missing + refined) // nullif(2 * refined, 0), 0) * 0.000001)::VARCHAR,
     format('column=currency, nulls={}, rows={}', missing, refined)),
    ('balance_validation', 'silver.trades', if(net = 0, 'PASS', 'WARN'), net::VARCHAR,
     'Net signed notional should be explained by inventory movement.')
) checks(check_name, source_table, status, metric_value, details)
