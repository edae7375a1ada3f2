WITH counted AS (
    SELECT batch_id, column_name, value, count(*) AS n,
           dense_rank() OVER (ORDER BY batch_id) AS place
    FROM (SELECT batch_id, symbol, side, currency, venue FROM trade_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (symbol, side, currency, venue))
    GROUP BY batch_id, column_name, value
), paired AS (
    SELECT l.batch_id, column_name, value, sum(if(c.place = l.place, n, 0)) AS own,
           sum(if(c.place < l.place, n, 0)) AS earlier
    FROM (SELECT DISTINCT batch_id, place FROM counted) l
    JOIN counted c ON c.place BETWEEN l.place - 7 AND l.place
    GROUP BY ALL
)
SELECT batch_id, column_name, load_rows, baseline_rows,
       sum(abs(own / load_rows - earlier / nullif(baseline_rows, 0))) / 2 AS distance
FROM (
    SELECT *, (sum(own) OVER load)::BIGINT AS load_rows,
           (sum(earlier) OVER load)::BIGINT AS baseline_rows
    FROM paired WINDOW load AS (PARTITION BY batch_id, column_name)
)
GROUP BY ALL
