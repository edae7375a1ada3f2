-- uses: partitioned_trades
SELECT trade_day, symbol, date_trunc('month', trade_day)::DATE AS trade_month,
       count(*) FILTER (ingestion_ts < '2026-03-01 00:00:00+00') AS old_layout_rows,
       count(*) FILTER (ingestion_ts >= '2026-03-01 00:00:00+00') AS new_layout_rows,
       sum(notional) AS total_notional
FROM partitioned_trades
GROUP BY ALL
