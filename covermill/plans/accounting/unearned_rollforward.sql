-- uses: ledger_rows, policies, months
SELECT m.accounting_period, reinsurer_segment,
       sum(if(l.accounting_period = m.accounting_period, written_premium, 0)) AS written_premium,
       sum(if(l.accounting_period = m.accounting_period, earned_premium, 0)) AS earned_premium,
       sum(if(l.accounting_period > m.accounting_period AND policy_period_bound_date < m.month_stop,
              earned_premium, 0)) AS unearned_premium
FROM ledger_rows AS l JOIN policies USING (policy_number), months AS m
WHERE reinsurer_segment IS NOT NULL
GROUP BY ALL
