-- uses: attributed_trades
SELECT CASE grouping(region, status) WHEN 3 THEN 'CURRENCY' WHEN 1 THEN 'REGION' ELSE 'STATUS' END
           AS grain,
       currency, region, status, count(*) AS trade_count, count(DISTINCT account_id) AS accounts,
       sum(notional) AS gross_notional, sum(signed_notional) AS net_signed_notional
FROM attributed_trades
WHERE validation_status = 'VALID'
GROUP BY currency, ROLLUP (region, status)
