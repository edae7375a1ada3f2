-- uses: typed_trades
SELECT * FROM typed_trades
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ingestion_ts DESC, source_seq DESC) = 1
