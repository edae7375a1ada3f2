-- Each version with every load that it shows: those with no overwrite between them and it.
SELECT v.batch_id AS version, l.batch_id
FROM load_log v JOIN load_log l ON l.batch_id <= v.batch_id
WHERE NOT EXISTS (
    SELECT 1 FROM load_log o
    WHERE o.operation = 'overwrite' AND o.batch_id > l.batch_id AND o.batch_id <= v.batch_id)
