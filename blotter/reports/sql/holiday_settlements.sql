-- uses: valid_trades
SELECT trade_id, account_id, currency, signed_notional, settlement_date, next_open_day,
       next_open_day - settlement_date AS days_delayed
FROM valid_trades
JOIN (
    SELECT closed.currency, closed.holiday_date AS settlement_date,
           min(closed.holiday_date + step::INT) AS next_open_day
    FROM settlement_holidays closed, range(1, 367) steps(step)
    WHERE isodow(closed.holiday_date) <= 5 AND isodow(closed.holiday_date + step::INT) <= 5
      AND NOT EXISTS (
          SELECT 1 FROM settlement_holidays later
          WHERE later.currency = closed.currency
            AND later.holiday_date = closed.holiday_date + step::INT)
    GROUP BY ALL
) USING (currency, settlement_date)
