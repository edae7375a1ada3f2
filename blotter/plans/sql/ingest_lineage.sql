-- uses: raw_trade_lines
SELECT trade_id, source_file, source_name FROM raw_trade_lines
