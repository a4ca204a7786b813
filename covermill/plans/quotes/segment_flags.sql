-- uses: quote_facts
SELECT job_number,
       (policy_risk_profile = 'Young Driver') IS TRUE AS young,
       (policy_risk_profile = 'Standard') IS TRUE AS standard,
       (policy_risk_profile = 'No Previous Insurance') IS TRUE AS no_history,
       list_contains(losses, 'Alcohol') IS TRUE AS alcohol,
       list_contains(endings, 'Non Payment') IS TRUE AS non_payment,
       (alcohol OR non_payment OR md_crm_coefficient > 1
        OR list_has_any(endings, ['Claims', 'False Declaration', 'Driving License Suspension',
                                  'Driving License Cancellation'])) IS TRUE AS aggravated,
       (md_crm_coefficient = 0.5) IS TRUE AS crm_50,
       (age BETWEEN 18 AND 21) IS TRUE AS age_18_21,
       (age < 25) IS TRUE AS under_25,
       (age >= 25) IS TRUE AS from_25,
       (reinsurer_segment LIKE '1a.%') IS TRUE AS good_score,
       (reinsurer_segment LIKE '1b.%') IS TRUE AS bad_score,
       (reinsurer_segment LIKE '2.%' AND age < 21) IS TRUE AS unscored_under_21,
       (reinsurer_segment LIKE '2.%' AND age BETWEEN 21 AND 24) IS TRUE AS unscored_21_24,
       (reinsurer_segment LIKE '2.%' AND age >= 25) IS TRUE AS unscored_from_25,
       not_yet_bought
FROM (SELECT *, floor((period_start - md_birthdate) / 365.2425) AS age,
             [entry.reason FOR entry IN previous_license_cancellations_suspensions] AS losses,
             [entry.reason FOR entry IN previous_terminations] AS endings
      FROM quote_facts)
