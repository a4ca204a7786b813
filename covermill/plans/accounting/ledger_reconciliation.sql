-- uses: ledger_rows
WITH items AS (
    SELECT 'period' AS check_level, policy_period_id::VARCHAR AS item, * FROM ledger_rows
    WHERE policy_period_id IS NOT NULL
    UNION ALL
    SELECT 'invoice', invoice_number, * FROM ledger_rows
), sums AS (
    SELECT check_level, policy_number, item,
           sum(written_premium) AS written, sum(earned_premium) AS earned
    FROM items GROUP BY ALL
)
SELECT check_level, policy_number, item, round(written, 6) AS written_premium,
       round(earned, 6) AS earned_premium, round(earned - written, 6) AS difference
FROM sums
WHERE if(check_level = 'period', difference > 0.1, abs(difference) > 0.01)
