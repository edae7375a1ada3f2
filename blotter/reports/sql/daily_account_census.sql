-- uses: account_history
SELECT midnight::DATE AS snapshot_date, region, status, count(*) AS accounts,
       sum(credit_limit) AS total_credit_limit, avg(risk_score) AS avg_risk_score
FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-03-31', INTERVAL 1 DAY) days(midnight)
JOIN account_history ON valid_from <= timezone('UTC', midnight)
                    AND timezone('UTC', midnight) < coalesce(valid_to, 'infinity')
WHERE account_id IS NOT NULL
GROUP BY ALL
