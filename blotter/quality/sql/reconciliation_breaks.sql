WITH source AS (
    SELECT source_seq, trade_id, account_id, symbol, side, quantity, price, batch_id, count(*) AS n
    FROM trade_events GROUP BY ALL
), compared AS (
    SELECT source_seq, coalesce(max(s.n), 0) AS source_rows, count(m.source_seq) AS mirror_rows,
           concat_ws(',',
               if(bool_or(s.trade_id IS DISTINCT FROM m.trade_id), 'trade_id', NULL),
               if(bool_or(s.account_id IS DISTINCT FROM m.account_id), 'account_id', NULL),
               if(bool_or(s.symbol IS DISTINCT FROM m.symbol), 'symbol', NULL),
               if(bool_or(s.side IS DISTINCT FROM m.side), 'side', NULL),
               if(bool_or(s.quantity IS DISTINCT FROM m.quantity), 'quantity', NULL),
               if(bool_or(s.price IS DISTINCT FROM m.price), 'price', NULL),
               if(bool_or(s.batch_id IS DISTINCT FROM m.batch_id), 'batch_id', NULL)) AS differing
    FROM source s FULL JOIN trade_mirror m USING (source_seq)
    GROUP BY ALL
)
SELECT source_seq,
       CASE WHEN mirror_rows = 0 THEN 'MISSING_IN_MIRROR'
            WHEN source_rows = 0 THEN 'MISSING_IN_SOURCE'
            WHEN differing <> '' THEN 'VALUE_MISMATCH' ELSE 'COUNT_MISMATCH' END AS break_type,
       source_rows, mirror_rows,
       if(break_type = 'VALUE_MISMATCH', differing, NULL) AS differing_columns
FROM compared
WHERE differing <> '' OR source_rows <> mirror_rows
