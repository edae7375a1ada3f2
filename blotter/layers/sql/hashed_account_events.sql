-- uses: typed_account_events
SELECT *, sha256(concat(status, '||', region, '||', credit_limit, '||', risk_score)) AS state_hash
FROM typed_account_events
