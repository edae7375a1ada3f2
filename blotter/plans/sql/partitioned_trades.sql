-- uses: refined_trades
SELECT * EXCLUDE (execution_algo, source_file, source_name, batch_id, source_seq),
       timezone('UTC', trade_ts)::DATE AS trade_day
FROM refined_trades
