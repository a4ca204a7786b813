-- uses: underwriting_rules, policies, policy_results
WITH stopped AS (
    SELECT s.policy_risk_profile AS profile, p.policy_number, earned_premium, claim_cost,
           coalesce(list_position([malus, too_young, licence_years < 1, low_ratio, group_class,
                                   old_vehicle, too_fast, foreign_licence, excluded_area, rounds],
                                  true), 11) AS stop
    FROM submissions AS s JOIN underwriting_rules USING (job_number)
    JOIN quotation_base USING (job_number) LEFT JOIN policies AS p USING (job_number)
    LEFT JOIN policy_results AS r ON r.policy_number = p.policy_number
), stepped AS (
    SELECT profile AS policy_risk_profile, step::INT AS step_number,
           ['malus', 'too_young', 'new_licence', 'low_ratio', 'group_class', 'old_vehicle',
            'too_fast', 'foreign_licence', 'excluded_area', 'rounds', 'kept'][step] AS rule_name,
           count(*) FILTER (stop = step) AS quotes, count(*) FILTER (stop > step) AS remaining,
           count(policy_number) FILTER (stop = step) AS policies,
           coalesce(sum(earned_premium) FILTER (stop = step), 0) AS earned_premium,
           coalesce(sum(claim_cost) FILTER (stop = step), 0)::DOUBLE AS claim_cost
    FROM stopped, range(1, 12) AS steps(step)
    GROUP BY profile, step
)
SELECT *, if(abs(earned_premium) > 1e-6, claim_cost / earned_premium, NULL) AS loss_ratio
FROM stepped
