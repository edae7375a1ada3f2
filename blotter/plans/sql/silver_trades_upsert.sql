-- uses: refined_trades, trades_loaded_before_march
SELECT r.*,
       CASE WHEN s.source_seq IS NULL THEN 'INSERTED'
            WHEN s.source_seq <> r.source_seq THEN 'UPDATED' ELSE 'KEPT' END AS merge_action
FROM refined_trades r
LEFT JOIN trades_loaded_before_march s ON s.trade_id IS NOT DISTINCT FROM r.trade_id
