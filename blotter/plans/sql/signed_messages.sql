-- uses: typed_trades
SELECT source_seq, side, notional, signed_notional FROM typed_trades
