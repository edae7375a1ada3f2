-- uses: valid_trades
WITH RECURSIVE owners AS (
    SELECT DISTINCT account_id, customer_id FROM account_events WHERE account_id IS NOT NULL
), reachable(account_id, other) AS (
    SELECT account_id, account_id FROM owners
    UNION
    SELECT r.account_id, b.account_id
    FROM reachable r JOIN owners a ON a.account_id = r.other JOIN owners b USING (customer_id)
)
SELECT r.account_id, min(other) AS group_id, count(*) AS group_size,
       coalesce(sum(gross), 0) AS group_gross_notional
FROM reachable r
LEFT JOIN (SELECT account_id AS other, sum(notional) AS gross FROM valid_trades GROUP BY ALL)
    USING (other)
GROUP BY ALL
