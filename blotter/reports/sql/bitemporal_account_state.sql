-- uses: state_as_of, history_by_load_time
SELECT account_id,
       CASE WHEN k.state_hash IS NULL THEN 'LEARNED_LATE' WHEN f.state_hash IS NULL THEN 'WITHDRAWN'
            WHEN k.state_hash <> f.state_hash THEN 'REVISED' ELSE 'CONFIRMED' END AS finding,
       k.status AS known_status, f.status AS final_status,
       k.region AS known_region, f.region AS final_region,
       k.credit_limit AS known_credit_limit, f.credit_limit AS final_credit_limit,
       k.risk_score AS known_risk_score, f.risk_score AS final_risk_score
FROM (
    FROM history_by_load_time
    WHERE known_before = '2026-02-16 00:00:00+00' AND valid_from <= '2026-02-15 00:00:00+00'
      AND coalesce(valid_to, 'infinity') > '2026-02-15 00:00:00+00'
) k FULL JOIN state_as_of f USING (account_id)
WHERE account_id IS NOT NULL
