-- uses: refined_trades
SELECT trade_ts::DATE AS trade_day, count(*) AS row_count, count(DISTINCT batch_id) AS loads,
       sum(signed_notional)::DECIMAL(38, 2) AS net_signed_notional
FROM refined_trades
GROUP BY ALL
