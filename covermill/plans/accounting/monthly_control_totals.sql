-- uses: premium_ledger, months
SELECT *, round(sum(written_premium - earned_premium) OVER (ORDER BY accounting_period), 2)
              AS balance
FROM (SELECT accounting_period,
             count(*) FILTER (written_ratio > 0) AS written_rows,
             count(*) FILTER (earned_ratio > 0) AS earned_rows,
             coalesce(sum(written_premium), 0) AS written_premium,
             coalesce(sum(earned_premium), 0) AS earned_premium
      FROM months LEFT JOIN premium_ledger USING (accounting_period)
      GROUP BY accounting_period)
