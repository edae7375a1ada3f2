-- Every spelling of a time in the loaded tables, with the instant that it stands for.
SELECT spelling,
       CASE WHEN regexp_full_match(
                spelling, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN timezone('UTC', TRY_CAST(spelling AS TIMESTAMP))
            WHEN regexp_full_match(
                spelling, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(spelling AS TIMESTAMPTZ) END AS instant
FROM (SELECT trade_ts AS spelling FROM trade_events UNION SELECT event_ts FROM account_events)
