-- The non-blank lines of both feeds; `object` is null unless the line holds one JSON object.
SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object
FROM (
    SELECT 'trades' AS feed, 'trade_events' AS source_name, * FROM trade_lines
    UNION ALL
    SELECT 'accounts', 'account_events', * FROM account_lines
)
WHERE regexp_matches(payload, '\S')
