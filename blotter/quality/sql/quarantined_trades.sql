-- uses: refined_trades
SELECT source_seq, trade_id, source_file, side, quantity, price, validation_status,
       concat_ws(',', if(trade_id IS NULL, 'INVALID_MISSING_TRADE_ID', NULL),
                      if(quantity <= 0, 'INVALID_QUANTITY', NULL),
                      if(price <= 0, 'INVALID_PRICE', NULL),
                      if(side NOT IN ('BUY', 'SELL'), 'INVALID_SIDE', NULL)) AS failed_rules,
       EXISTS (SELECT 1 FROM typed_trades t
               WHERE t.trade_id = r.trade_id AND t.validation_status = 'VALID') AS hides_valid
FROM (FROM refined_trades UNION FROM typed_trades WHERE trade_id IS NULL) r
WHERE validation_status <> 'VALID'
