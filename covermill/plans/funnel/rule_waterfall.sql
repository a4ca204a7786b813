-- uses: quote_facts, underwriting_rules
WITH stopped AS (
    SELECT policy_risk_profile, quote_day,
           coalesce(list_position([malus, too_young, low_ratio, group_class, old_vehicle, too_fast,
                                   foreign_licence, excluded_area, rounds], true), 10) AS stop
    FROM quote_facts JOIN underwriting_rules USING (job_number)
), grid AS (
    SELECT policy_risk_profile, quote_day, step::INT AS step_number,
           ['all', 'malus', 'too_young', 'low_ratio', 'group_class', 'old_vehicle', 'too_fast',
            'foreign_licence', 'excluded_area', 'rounds'][step + 1] AS rule_name
    FROM unnest(['Young Driver', 'Standard', 'No Previous Insurance']) AS p(policy_risk_profile),
         unnest([DATE '2023-06-18', DATE '2023-06-11']) AS d(quote_day), range(10) AS s(step)
)
SELECT grid.*, count(*) FILTER (stop = step_number) AS removed,
       count(*) FILTER (stop > step_number) AS remaining,
       count(*) FILTER (stop > step_number) / nullif(count(stop), 0) AS remaining_share
FROM grid LEFT JOIN stopped USING (policy_risk_profile, quote_day)
GROUP BY ALL
