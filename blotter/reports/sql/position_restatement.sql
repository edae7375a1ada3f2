-- uses: attributed_trades, trades_loaded_before_march, history_by_load_time
SELECT account_id, customer_id, region, status,
       count(*) FILTER (reported) AS reported_count,
       count(*) FILTER (NOT reported) AS restated_count,
       coalesce(sum(signed_notional) FILTER (reported), 0) AS reported_net,
       coalesce(sum(signed_notional) FILTER (NOT reported), 0) AS restated_net,
       coalesce(sum(abs(signed_notional)) FILTER (reported), 0) AS reported_gross,
       coalesce(sum(abs(signed_notional)) FILTER (NOT reported), 0) AS restated_gross
FROM (
    SELECT t.*, customer_id, region, status, true AS reported
    FROM trades_loaded_before_march t
    LEFT JOIN (FROM history_by_load_time WHERE known_before = '2026-03-01 00:00:00+00') h
      ON h.account_id = t.account_id
     AND valid_from <= trade_ts AND trade_ts < coalesce(valid_to, 'infinity')
    UNION ALL BY NAME
    SELECT *, false AS reported FROM attributed_trades
)
WHERE validation_status = 'VALID' AND trade_ts < '2026-03-01 00:00:00+00'
GROUP BY ALL
HAVING reported_count <> restated_count OR reported_net <> restated_net
    OR reported_gross <> restated_gross
