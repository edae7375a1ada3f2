-- uses: attributed_trades
SELECT account_id, customer_id, region, status, count(*) AS trade_count,
       sum(signed_notional) AS net_signed_notional, sum(abs(signed_notional)) AS gross_notional
FROM attributed_trades
WHERE validation_status = 'VALID'
GROUP BY ALL
