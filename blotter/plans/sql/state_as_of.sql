-- uses: account_history
SELECT * FROM account_history
WHERE valid_from <= '2026-02-15 00:00:00+00'
  AND coalesce(valid_to, 'infinity') > '2026-02-15 00:00:00+00'
