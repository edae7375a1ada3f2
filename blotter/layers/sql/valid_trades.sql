-- uses: refined_trades
SELECT * FROM refined_trades WHERE validation_status = 'VALID'
