-- uses: dated_trades
WITH spans AS (
    SELECT trade_date, settlement_date,
           sign(settlement_date - trade_date) * len([
               n FOR n IN range(1, abs(settlement_date - trade_date) + 1)
               IF isodow(least(trade_date, settlement_date) + n::INTEGER) <= 5]) AS cycle_days
    FROM (SELECT DISTINCT trade_date, settlement_date FROM dated_trades)
), cycles AS (
    SELECT trade_id, account_id, currency, notional, trade_date, settlement_date, cycle_days
    FROM dated_trades JOIN spans USING (trade_date, settlement_date)
), usual AS (
    SELECT currency, first(cycle_days ORDER BY n DESC, cycle_days) AS usual_days
    FROM (SELECT currency, cycle_days, count(*) AS n FROM cycles GROUP BY ALL)
    GROUP BY currency
)
SELECT c.*, usual_days,
       CASE WHEN settlement_date < trade_date THEN 'BEFORE_TRADE'
            WHEN isodow(settlement_date) > 5 THEN 'ON_WEEKEND'
            WHEN cycle_days < usual_days THEN 'EARLY'
            WHEN cycle_days > usual_days THEN 'LATE' END AS reason
FROM cycles c JOIN usual u ON u.currency IS NOT DISTINCT FROM c.currency
WHERE reason IS NOT NULL
