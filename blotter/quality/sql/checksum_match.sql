-- Compares the rows themselves, so it states everything but the checksums' values.
SELECT batch_id, 'checksum_match' AS check_name, 'trade_events' AS source_table,
       'trade_mirror' AS target_table, if(bool_and(surplus = 0), 'PASS', 'FAIL') AS status,
       'columns=trade_id,account_id,symbol,side,quantity,price' AS details
FROM (
    SELECT batch_id, trade_id, account_id, symbol, side, quantity, price, sum(weight) AS surplus
    FROM (SELECT *, 1 AS weight FROM trade_events
          UNION ALL BY NAME SELECT *, -1 AS weight FROM trade_mirror)
    GROUP BY ALL
)
GROUP BY batch_id
