-- uses: account_history
SELECT account_id, valid_from, valid_to FROM account_history
