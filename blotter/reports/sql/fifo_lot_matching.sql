-- uses: bookable_trades
WITH lots AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY account_id, symbol, currency, side ORDER BY trade_ts, source_seq) AS last_unit
    FROM bookable_trades
)
SELECT b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id, b.account_id, b.symbol, b.currency,
       (least(b.last_unit, s.last_unit)
           - greatest(b.last_unit - b.quantity, s.last_unit - s.quantity))::BIGINT
           AS matched_quantity,
       (matched_quantity::DECIMAL(20, 0) * (s.price - b.price))::DECIMAL(38, 4) AS realized_pnl
FROM lots b
JOIN lots s ON s.account_id = b.account_id AND s.symbol = b.symbol
           AND s.currency IS NOT DISTINCT FROM b.currency
           AND s.last_unit > b.last_unit - b.quantity AND b.last_unit > s.last_unit - s.quantity
WHERE b.side = 'BUY' AND s.side = 'SELL'
