-- uses: typed_trades
SELECT source_seq, quantity, price, notional FROM typed_trades
