-- uses: times_read
SELECT e.* REPLACE (
    TRY_CAST(credit_limit::VARCHAR AS DECIMAL(18, 2)) AS credit_limit, instant AS event_ts)
FROM account_events e LEFT JOIN times_read ON spelling = e.event_ts
