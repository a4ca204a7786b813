-- uses: ledger_reconciliation, premium_ledger, policies
WITH firsts AS (
    SELECT check_level, policy_number, item FROM ledger_reconciliation
    QUALIFY row_number() OVER (
        PARTITION BY check_level
        ORDER BY policy_number, if(check_level = 'period', try_cast(item AS BIGINT), 0), item) = 1
)
SELECT check_level, policy_number, invoice_number, accounting_period, written_premium,
       earned_premium, bind_date, policy_period_start, policy_period_end,
       total_premium_rpt::DOUBLE AS total_premium_rpt
FROM firsts JOIN premium_ledger USING (policy_number) LEFT JOIN policies USING (policy_number)
WHERE check_level = 'period' OR invoice_number = item
