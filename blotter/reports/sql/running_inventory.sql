-- uses: bookable_trades
SELECT account_id, symbol, trade_date,
       TRY_CAST(sum(bought - sold) OVER so_far - (bought - sold) AS BIGINT) AS opening_quantity,
       TRY_CAST(bought AS BIGINT) AS bought, TRY_CAST(sold AS BIGINT) AS sold,
       TRY_CAST(sum(bought - sold) OVER so_far AS BIGINT) AS closing_quantity, net_signed_notional
FROM (
    SELECT account_id, symbol, trade_date, sum(if(side = 'BUY', quantity, 0)) AS bought,
           sum(if(side = 'SELL', quantity, 0)) AS sold, sum(signed_notional) AS net_signed_notional
    FROM bookable_trades GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY account_id, symbol ORDER BY trade_date)
