-- uses: raw_trade_lines
SELECT * EXCLUDE (line_no, named) FROM raw_trade_lines
