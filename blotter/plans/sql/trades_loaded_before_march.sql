-- uses: typed_trades
SELECT * FROM typed_trades WHERE ingestion_ts < '2026-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ingestion_ts DESC, source_seq DESC) = 1
