-- uses: typed_trades, typed_account_events
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(95 * len(lags) + 99) // 100] AS p95_lag, lags[-1] AS max_lag
FROM (
    SELECT feed, batch_id, count(*) FILTER (lag IS NULL) AS undated_rows,
           count(*) FILTER (lag < 0) AS future_rows,
           count(*) FILTER (lag BETWEEN 0 AND 86400) AS on_time_rows,
           count(*) FILTER (lag > 86400) AS late_rows,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (
        SELECT *, floor((epoch_us(ingestion_ts) - epoch_us(sent)) / 1e6)::BIGINT AS lag
        FROM (SELECT 'trades' AS feed, batch_id, ingestion_ts, trade_ts AS sent FROM typed_trades
              UNION ALL
              SELECT 'accounts', batch_id, ingestion_ts, event_ts FROM typed_account_events)
    )
    GROUP BY ALL
)
