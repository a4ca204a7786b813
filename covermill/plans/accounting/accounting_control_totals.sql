-- uses: premium_ledger, claims_with_policy
SELECT stage, row_count, coalesce(amount, 0)::DOUBLE AS amount
FROM (
    SELECT 'invoices', count(*), sum(premium_ht_paid_to_insurer) FROM invoices
    UNION ALL
    SELECT 'invoices_keyed', count(*), sum(premium_ht_paid_to_insurer) FROM invoices
    WHERE policy_number IS NOT NULL AND invoice_number IS NOT NULL
    UNION ALL
    SELECT 'ledger_written', count(*), sum(written_premium) FROM premium_ledger
    WHERE written_ratio > 0
    UNION ALL
    SELECT 'ledger_earned', count(*), sum(earned_premium) FROM premium_ledger WHERE earned_ratio > 0
    UNION ALL
    SELECT 'claims', count(*), sum(total_cost) FROM claims
    UNION ALL
    SELECT 'claims_with_segment', count(*), sum(total_cost) FROM claims_with_policy
    WHERE reinsurer_segment IS NOT NULL
    UNION ALL
    SELECT 'claims_in_calendar', count(*), sum(total_cost) FROM claims_with_policy
    WHERE reinsurer_segment IS NOT NULL AND year(loss_date) IN (2023, 2024)
) AS stages(stage, row_count, amount)
