-- uses: bookable_trades
SELECT *, round(net_quantity::DECIMAL(20, 0) * mark_price, 2)::DECIMAL(38, 2) AS market_value,
       market_value - net_signed_notional AS total_pnl
FROM (
    SELECT account_id, symbol, currency,
           TRY_CAST(sum(if(side = 'BUY', quantity, -quantity)) AS BIGINT) AS net_quantity,
           sum(signed_notional) AS net_signed_notional, mark_price
    FROM (
        SELECT *, first(price) OVER (
            PARTITION BY symbol, currency ORDER BY trade_ts DESC, source_seq DESC) AS mark_price
        FROM bookable_trades WHERE trade_ts < '2026-04-01 00:00:00+00'
    )
    GROUP BY ALL
)
