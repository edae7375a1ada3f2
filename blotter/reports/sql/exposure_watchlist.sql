-- uses: account_position_summary
SELECT * EXCLUDE (net_signed_notional), net_signed_notional
FROM account_position_summary
WHERE status IN ('REVIEW', 'SUSPENDED') OR gross_notional >= 100000
