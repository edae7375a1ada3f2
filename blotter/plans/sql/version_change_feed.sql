-- uses: read_as_of_version
SELECT trade_id,
       CASE WHEN o.source_seq IS NULL THEN 'INSERT'
            WHEN n.source_seq IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
       o.source_seq AS old_source_seq, n.source_seq AS new_source_seq,
       o.quantity AS old_quantity, n.quantity AS new_quantity,
       o.price AS old_price, n.price AS new_price
FROM (
    FROM read_as_of_version WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY ingestion_ts DESC, source_seq DESC) = 1
) o FULL JOIN (
    FROM typed_trades
    WHERE trade_id IS NOT NULL AND batch_id IN (
        SELECT batch_id FROM visible_loads WHERE version = (SELECT max(batch_id) FROM load_log))
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY ingestion_ts DESC, source_seq DESC) = 1
) n USING (trade_id)
WHERE change_type <> 'UPDATE'
   OR (o.account_id, o.symbol, o.side, o.quantity, o.price, o.trade_ts)
      IS DISTINCT FROM (n.account_id, n.symbol, n.side, n.quantity, n.price, n.trade_ts)
