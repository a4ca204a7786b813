-- uses: ledger_rows
WITH parts AS (
    SELECT *,
           coalesce(written_ratio / nullif(sum(written_ratio) OVER period_rows, 0), 0) AS written,
           coalesce(earned_ratio / nullif(sum(earned_ratio) OVER period_rows, 0), 0) AS earned
    FROM ledger_rows
    WHERE policy_period_id IS NOT NULL
    WINDOW period_rows AS (PARTITION BY policy_period_id)
)
SELECT policy_period_id, policy_number, accounting_period,
       sum(written) AS written_exposure,
       sum(if(is_cancellation OR policy_period_cancellation_date IS NOT NULL, 0, written))
           AS net_written_exposure,
       sum(earned) AS earned_exposure
FROM parts
GROUP BY ALL
