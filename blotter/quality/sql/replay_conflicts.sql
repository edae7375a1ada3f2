-- uses: typed_trades
SELECT trade_id, count(*) AS sendings,
       count(DISTINCT (account_id, symbol, side, quantity, price, trade_ts)) AS payloads,
       first(source_seq ORDER BY ingestion_ts, source_seq) AS first_seq,
       last(source_seq ORDER BY ingestion_ts, source_seq) AS last_seq,
       concat_ws(',', if(count(DISTINCT [account_id]) > 1, 'account_id', NULL),
                      if(count(DISTINCT [symbol]) > 1, 'symbol', NULL),
                      if(count(DISTINCT [side]) > 1, 'side', NULL),
                      if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
                      if(count(DISTINCT [price]) > 1, 'price', NULL),
                      if(count(DISTINCT [trade_ts]) > 1, 'trade_ts', NULL)) AS changed_columns,
       last(signed_notional ORDER BY ingestion_ts, source_seq)::DECIMAL(38, 2)
           - first(signed_notional ORDER BY ingestion_ts, source_seq) AS net_change
FROM (SELECT DISTINCT * FROM typed_trades WHERE trade_id IS NOT NULL)
GROUP BY trade_id
HAVING payloads > 1
