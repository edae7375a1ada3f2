-- uses: daily_symbol_notional
SELECT *, (gross_notional * prior_days)::DOUBLE / nullif(prior_gross, 0) AS activity_ratio,
       prior_days >= 5 AND gross_notional * prior_days > 3 * prior_gross AS is_surge
FROM (
    SELECT d.trade_date, d.symbol, d.currency, d.gross_notional,
           count(p.gross_notional) AS prior_days, coalesce(sum(p.gross_notional), 0) AS prior_gross
    FROM daily_symbol_notional d
    LEFT JOIN daily_symbol_notional p
      ON p.symbol IS NOT DISTINCT FROM d.symbol AND p.currency IS NOT DISTINCT FROM d.currency
     AND p.trade_date BETWEEN d.trade_date - 28 AND d.trade_date - 1
    WHERE d.trade_date IS NOT NULL AND d.gross_notional IS NOT NULL
    GROUP BY ALL
)
