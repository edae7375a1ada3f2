-- uses: valid_trades
SELECT symbol, sum(if(side = 'BUY', notional, 0)) AS buy_notional,
       sum(if(side = 'SELL', notional, 0)) AS sell_notional,
       sum(signed_notional) AS net_signed_notional
FROM valid_trades
GROUP BY ALL
