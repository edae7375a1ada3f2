SELECT batch_id,
       CASE WHEN sum(copied) = 0 THEN 'ADDED' WHEN sum(original) = 0 THEN 'DROPPED'
            WHEN bool_and(copied = original) THEN 'KEPT' ELSE 'REPAIRED' END AS action,
       sum(copied)::BIGINT AS rows_before,
       sum(greatest(copied - original, 0))::BIGINT AS rows_removed,
       sum(greatest(original - copied, 0))::BIGINT AS rows_added,
       sum(original)::BIGINT AS rows_after
FROM (
    SELECT batch_id, count(*) FILTER (in_source) AS original,
           count(*) FILTER (NOT in_source) AS copied
    FROM (
        SELECT *, true AS in_source FROM trade_events
        UNION ALL BY NAME
        SELECT *, false AS in_source FROM trade_mirror
    )
    GROUP BY source_seq, trade_id, account_id, symbol, side, quantity, price, batch_id
)
GROUP BY batch_id
