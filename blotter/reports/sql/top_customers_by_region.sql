-- uses: account_position_summary
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY gross_notional DESC, customer_id))::INT
           AS customer_rank,
       customer_id, accounts, gross_notional,
       gross_notional::DOUBLE / nullif(sum(gross_notional) OVER (PARTITION BY region), 0)
           AS region_share
FROM (
    SELECT region, customer_id, count(DISTINCT account_id) AS accounts,
           sum(gross_notional) AS gross_notional
    FROM account_position_summary
    WHERE customer_id IS NOT NULL AND gross_notional IS NOT NULL
    GROUP BY ALL
)
QUALIFY customer_rank <= 10
