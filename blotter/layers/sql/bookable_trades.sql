-- uses: dated_trades
SELECT * FROM dated_trades
WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND side IS NOT NULL
  AND notional IS NOT NULL AND trade_ts IS NOT NULL
