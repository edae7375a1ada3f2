WITH delivered AS (
    SELECT source_name, regexp_replace(source_file, '^\d+_|_\d+\.json$', '', 'g') AS gateway,
           timezone('UTC', ingestion_ts)::DATE AS ingestion_date,
           count(DISTINCT source_file) AS files, count(*) AS n
    FROM (SELECT source_name, source_file, ingestion_ts FROM trade_events
          UNION ALL SELECT source_name, source_file, ingestion_ts FROM account_events)
    GROUP BY ALL
), calendar AS (
    SELECT source_name, gateway,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS ingestion_date
    FROM (SELECT source_name, gateway, min(ingestion_date) AS first_day,
                 (SELECT max(ingestion_date) FROM delivered) AS last_day
          FROM delivered GROUP BY source_name, gateway)
)
SELECT *, CASE WHEN row_count = 0 AND usual_rows > 0 THEN 'MISSING'
               WHEN row_count * 2 < usual_rows THEN 'SHORT' ELSE 'OK' END AS finding
FROM (
    SELECT source_name, gateway, ingestion_date, coalesce(files, 0) AS file_count,
           coalesce(n, 0) AS row_count,
           avg(coalesce(n, 0)) OVER (
               PARTITION BY source_name, gateway, isodow(ingestion_date) ORDER BY ingestion_date
               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM calendar LEFT JOIN delivered USING (source_name, gateway, ingestion_date)
)
