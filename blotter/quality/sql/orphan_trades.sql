-- uses: attributed_trades
SELECT trade_id, account_id, trade_ts, notional,
       CASE WHEN account_id IS NULL THEN 'NO_ACCOUNT_ID'
            WHEN NOT EXISTS (SELECT 1 FROM account_events e WHERE e.account_id = t.account_id)
            THEN 'UNKNOWN_ACCOUNT'
            WHEN trade_ts IS NULL THEN 'NO_TRADE_TIME' ELSE 'BEFORE_FIRST_VERSION' END AS reason,
       (SELECT min(valid_from) FROM account_history h WHERE h.account_id = t.account_id)
           AS first_valid_from
FROM attributed_trades t
WHERE validation_status = 'VALID' AND valid_from IS NULL
