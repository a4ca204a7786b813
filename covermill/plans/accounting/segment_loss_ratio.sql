-- uses: reinsurer_statement
WITH filled AS (
    SELECT accounting_period, reinsurer_segment, earned_premium, earned_exposure,
           coalesce(claim_count, 0) AS claim_count, coalesce(claim_cost, 0) AS claim_cost
    FROM reinsurer_statement
)
SELECT *,
       if(abs(earned_premium) > 1e-9, claim_cost / earned_premium, NULL) AS loss_ratio,
       if(abs(earned_exposure) > 1e-9, claim_count / earned_exposure, NULL) AS frequency,
       if(abs(sum(earned_premium) OVER so_far) > 1e-9,
          sum(claim_cost) OVER so_far / sum(earned_premium) OVER so_far, NULL)
              AS loss_ratio_to_date,
       if(abs(sum(earned_exposure) OVER so_far) > 1e-9,
          sum(claim_count) OVER so_far / sum(earned_exposure) OVER so_far, NULL)
              AS frequency_to_date
FROM filled
WINDOW so_far AS (PARTITION BY reinsurer_segment ORDER BY accounting_period)
