WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages),
compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS last_id FROM payloads),
typed AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN last_id END AS refers_to
    FROM compared)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
    CAST(NULL AS VARCHAR) AS problem
FROM typed
