SELECT audit_ts, * EXCLUDE (audit_ts) FROM audit_history WHERE status <> 'PASS'
