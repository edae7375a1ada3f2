-- uses: bookable_trades, attributed_trades
WITH owned AS (
    SELECT t.*, a.customer_id FROM bookable_trades t JOIN attributed_trades a USING (trade_id)
)
SELECT t.trade_id, t.account_id, t.customer_id, t.symbol, e.trade_id AS counterpart_id,
       e.account_id AS counterpart_account_id, least(t.quantity, e.quantity) AS crossed_quantity,
       epoch_us(t.trade_ts) - epoch_us(e.trade_ts) AS gap_micros
FROM owned t
JOIN owned e USING (customer_id, symbol)
WHERE e.side <> t.side AND e.account_id <> t.account_id
  AND (e.trade_ts, e.source_seq) < (t.trade_ts, t.source_seq) AND gap_micros <= 300000000
QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY e.trade_ts DESC, e.source_seq DESC) = 1
