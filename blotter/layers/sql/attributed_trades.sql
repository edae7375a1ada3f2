-- uses: refined_trades, account_history
SELECT t.*, h.customer_id, h.status, h.region, h.credit_limit, h.risk_score,
       h.valid_from, h.valid_to
FROM refined_trades t
LEFT JOIN account_history h
  ON h.account_id = t.account_id
 AND h.valid_from <= t.trade_ts AND t.trade_ts < coalesce(h.valid_to, 'infinity')
