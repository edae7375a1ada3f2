-- uses: account_position_summary
SELECT account_id AS "ACCOUNT_ID", customer_id AS "CUSTOMER_ID", region AS "REGION",
       status AS "STATUS", trade_count AS "TRADE_COUNT",
       TRY_CAST(net_signed_notional AS DECIMAL(18, 2)) AS "NET_SIGNED_NOTIONAL",
       TRY_CAST(gross_notional AS DECIMAL(18, 2)) AS "GROSS_NOTIONAL"
FROM account_position_summary
