-- uses: typed_trades
SELECT source_seq, trade_id, side, quantity, price, validation_status FROM typed_trades
