-- uses: attributed_trades
SELECT trade_id, account_id, symbol, trade_ts, signed_notional, validation_status, customer_id,
       status, region, credit_limit, risk_score, valid_from, valid_to
FROM attributed_trades
