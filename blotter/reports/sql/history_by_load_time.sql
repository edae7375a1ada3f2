-- uses: hashed_account_events
-- The account history as it could be built at each of two past moments.
SELECT * EXCLUDE (event_ts), event_ts AS valid_from,
       lead(event_ts) OVER (
           PARTITION BY known_before, account_id ORDER BY event_ts NULLS FIRST, event_seq
       ) AS valid_to
FROM (
    FROM hashed_account_events
    JOIN (VALUES (TIMESTAMPTZ '2026-02-16 00:00:00+00'), (TIMESTAMPTZ '2026-03-01 00:00:00+00'))
        moments(known_before) ON ingestion_ts < known_before
    QUALIFY state_hash IS DISTINCT FROM lag(state_hash) OVER (
        PARTITION BY known_before, account_id ORDER BY event_ts NULLS FIRST, event_seq)
)
