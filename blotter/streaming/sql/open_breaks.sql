-- uses: reconciliation_breaks
SELECT source_seq, break_type,
       coalesce((SELECT min(batch_id) FROM trade_events e WHERE e.source_seq = b.source_seq),
                (SELECT min(batch_id) FROM trade_mirror m WHERE m.source_seq = b.source_seq))
           AS batch_id
FROM reconciliation_breaks b
WHERE break_type <> 'COUNT_MISMATCH'
