-- uses: valid_trades
SELECT *, timezone('UTC', trade_ts)::DATE AS trade_date FROM valid_trades
