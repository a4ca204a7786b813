-- uses: ledger_rows
SELECT policy_number, invoice_number, accounting_period,
       sum(written_ratio) AS written_ratio, sum(earned_ratio) AS earned_ratio,
       sum(written_premium) AS written_premium, sum(earned_premium) AS earned_premium
FROM ledger_rows
GROUP BY ALL
