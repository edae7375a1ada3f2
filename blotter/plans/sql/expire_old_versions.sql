-- uses: expiry_outcomes
SELECT *, if(outcome = 'KEPT', rows_before, 0) AS rows_after FROM expiry_outcomes
