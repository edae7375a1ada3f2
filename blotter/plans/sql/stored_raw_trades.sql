SELECT * FROM trade_events
