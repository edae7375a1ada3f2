-- uses: account_history
SELECT * FROM account_history WHERE valid_to IS NULL
