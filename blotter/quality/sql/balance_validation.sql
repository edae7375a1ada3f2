-- uses: refined_trades
SELECT timezone('UTC', trade_ts)::DATE AS trade_date, currency, count(*) AS trade_count,
       sum(signed_notional) AS net_signed_notional,
       coalesce(sum(signed_notional) FILTER (validation_status <> 'VALID'), 0) AS invalid_net,
       if(sum(signed_notional) = 0, 'PASS', 'WARN') AS status
FROM refined_trades
GROUP BY ALL
