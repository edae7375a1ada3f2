-- uses: typed_trades
SELECT timezone('UTC', ingestion_ts)::DATE AS ingestion_date, count(*) AS row_count,
       count(*) FILTER (validation_status <> 'VALID') AS invalid_count,
       count(*) - count(trade_ts) AS undated_count,
       count(*) - count(currency) AS null_currency_count,
       if(count(*) = count(currency), 'PASS', 'FAIL') AS null_status,
       sum(signed_notional) AS net_signed_notional,
       if(sum(signed_notional) = 0, 'PASS', 'WARN') AS balance_status
FROM typed_trades
GROUP BY ALL
