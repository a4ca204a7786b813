-- uses: policies, months
WITH placed AS (
    SELECT *,
           strftime(coalesce(claim_date, date_opened), '%Y-%m') = accounting_period AS due,
           due AND phase = 'CLOTURE' AS closed,
           due AND nature IS DISTINCT FROM 'MATÉRIEL' AS injury,
           due AND accident_type IN ('BRIS DE GLACE REMPLACÉ', 'BRIS DE GLACE RÉPARÉ') AS glass
    FROM claims JOIN policies ON policy_name = policy_number, months
    WHERE reinsurer_segment IS NOT NULL
)
SELECT accounting_period, reinsurer_segment,
       count(*) FILTER (due) AS claim_count,
       coalesce(sum(total_cost) FILTER (due), 0)::DOUBLE AS claim_cost,
       coalesce(sum(reserved) FILTER (due), 0)::DOUBLE AS claim_reserve,
       count(*) FILTER (closed) AS closed_count,
       coalesce(sum(total_cost) FILTER (closed), 0)::DOUBLE AS closed_cost,
       count(*) FILTER (injury) AS injury_count,
       coalesce(sum(total_cost) FILTER (injury), 0)::DOUBLE AS injury_cost,
       coalesce(sum(reserved) FILTER (injury), 0)::DOUBLE AS injury_reserve,
       count(*) FILTER (glass) AS glass_count,
       coalesce(sum(total_cost) FILTER (glass), 0)::DOUBLE AS glass_cost
FROM placed GROUP BY ALL
