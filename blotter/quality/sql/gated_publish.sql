-- uses: typed_trades
WITH judged AS (
    SELECT *, if(invalid_rows * 20 > row_count OR null_currency_rows * 5 > row_count * 2,
                 'HELD', 'PUBLISHED') AS decision
    FROM (SELECT batch_id, count(*) AS row_count,
                 count(*) FILTER (validation_status <> 'VALID') AS invalid_rows,
                 count(*) - count(currency) AS null_currency_rows
          FROM typed_trades GROUP BY ALL)
), published AS (
    SELECT batch_id FROM trade_events JOIN judged USING (batch_id) WHERE decision = 'PUBLISHED'
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY ingestion_ts DESC, source_seq DESC) = 1
)
SELECT *, (SELECT count(*) FROM published p WHERE p.batch_id = j.batch_id) AS published_trades
FROM judged j
