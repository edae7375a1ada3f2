-- uses: bookable_trades, attributed_trades
SELECT t.trade_id, e.trade_id AS counterpart_id, t.account_id, t.symbol, t.quantity,
       epoch_us(t.trade_ts) - epoch_us(e.trade_ts) AS gap_micros, a.status
FROM bookable_trades t
JOIN bookable_trades e USING (account_id, symbol, quantity)
JOIN attributed_trades a ON a.trade_id = t.trade_id
WHERE e.side <> t.side AND (e.trade_ts, e.source_seq) < (t.trade_ts, t.source_seq)
  AND gap_micros <= 60000000
QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY e.trade_ts DESC, e.source_seq DESC) = 1
