-- uses: dated_trades
SELECT trade_date, symbol, currency, count(*) AS trade_count, sum(notional) AS gross_notional,
       sum(signed_notional) AS net_signed_notional
FROM dated_trades
GROUP BY ALL
