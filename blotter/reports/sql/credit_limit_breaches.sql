-- uses: attributed_trades
SELECT account_id, trade_date, count(*) AS breach_count, max(exposure) AS peak_exposure,
       first(trade_id ORDER BY trade_ts, source_seq) AS first_trade_id,
       min(trade_ts) AS first_breach_ts,
       first(credit_limit ORDER BY trade_ts, source_seq) AS credit_limit
FROM (
    SELECT *, timezone('UTC', trade_ts)::DATE AS trade_date,
           abs(sum(signed_notional) OVER (
               PARTITION BY account_id, trade_date ORDER BY trade_ts, source_seq)) AS exposure
    FROM attributed_trades
    WHERE validation_status = 'VALID' AND notional IS NOT NULL
)
WHERE exposure > credit_limit
GROUP BY account_id, trade_date
