-- uses: refined_trades
SELECT trade_id, source_seq, source_file, ingestion_ts, batch_id FROM refined_trades
