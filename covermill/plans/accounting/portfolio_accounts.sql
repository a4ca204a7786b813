-- uses: policy_results, policies, risk_bands
SELECT *, if(abs(earned_premium) > 1e-6, claim_cost / earned_premium, NULL) AS loss_ratio
FROM (SELECT package_name, driver_band, coalesce(sum(written_premium), 0) AS written_premium,
             coalesce(sum(earned_premium), 0) AS earned_premium,
             coalesce(sum(unearned_premium), 0) AS unearned_premium,
             coalesce(sum(earned_exposure), 0) AS earned_exposure,
             coalesce(sum(claim_count), 0)::BIGINT AS claim_count,
             coalesce(sum(claim_cost), 0)::DOUBLE AS claim_cost
      FROM policy_results JOIN policies USING (policy_number) JOIN risk_bands USING (job_number)
      WHERE package_name IS NOT NULL AND driver_band IS NOT NULL
      GROUP BY ROLLUP (package_name, driver_band))
