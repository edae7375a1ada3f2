-- uses: valid_trades
SELECT t.account_id, trade_count, gross_notional,
       first(k.account_id ORDER BY k.events DESC, k.account_id) AS suggested_id,
       count(k.account_id) AS candidates
FROM (
    SELECT account_id, count(*) AS trade_count, sum(notional) AS gross_notional
    FROM valid_trades ANTI JOIN account_events USING (account_id)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
) t
LEFT JOIN (SELECT account_id, count(*) AS events FROM account_events GROUP BY ALL) k
  ON upper(trim(k.account_id, ' ')) = upper(trim(t.account_id, ' '))
GROUP BY ALL
