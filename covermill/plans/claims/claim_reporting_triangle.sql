WITH cells AS (
    SELECT strftime(coalesce(claim_date, date_opened), '%Y-%m') AS loss_month,
           greatest(date_diff('month', coalesce(claim_date, date_opened), date_opened), 0)::INT
               AS delay_months,
           count(*) AS claim_count, coalesce(sum(total_cost), 0)::DOUBLE AS claim_cost
    FROM claims WHERE date_opened IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(claim_count) OVER so_far)::BIGINT AS count_to_date,
       sum(claim_cost) OVER so_far AS cost_to_date,
       sum(claim_count) OVER so_far / sum(claim_count) OVER (PARTITION BY loss_month)
           AS reported_share
FROM cells
WINDOW so_far AS (PARTITION BY loss_month ORDER BY delay_months)
