-- uses: quote_flags, dated_weights
-- Each quote once for every report, title, channel and bucket under which it is counted.
WITH flag_groups(report, number, needs_first, listed) AS (VALUES
    ('daily', 0, false, 'young standard no_history aggravated'),
    ('daily', 1, false, 'excluded_area excluded_driver excluded_vehicle aggravated'),
    ('daily', 2, true, 'young excluded_area excluded_driver excluded_vehicle good_score bad_score
        unscored_under_21 unscored_21_24 unscored_from_25 not_yet_bought'),
    ('daily', 3, true, 'standard excluded_area excluded_driver excluded_vehicle crm_50
        not_yet_bought'),
    ('detailed', 0, false, 'young standard no_history aggravated'),
    ('detailed', 1, true, 'young excluded_area excluded_driver excluded_vehicle good_score
        bad_score unscored_under_21 unscored_21_24 unscored_from_25 not_yet_bought age_18_21'),
    ('detailed', 2, true, 'standard excluded_area excluded_driver excluded_vehicle crm_50
        not_yet_bought'),
    ('detailed', 3, true, 'no_history excluded_area excluded_driver excluded_vehicle under_25
        from_25 not_yet_bought'),
    ('detailed', 4, true, 'young malus area_13_93 area_monaco too_young rounds low_ratio
        group_class too_fast old_vehicle was_terminated foreign_licence'),
    ('detailed', 5, true, 'standard malus area_13_93 area_monaco too_young rounds
        group_class too_fast old_vehicle was_terminated foreign_licence'),
    ('detailed', 6, true, 'no_history malus area_13_93 area_monaco too_young rounds low_ratio
        group_class too_fast old_vehicle was_terminated foreign_licence'),
    ('detailed', 7, false, 'aggravated alcohol malus non_payment'),
    ('decline', 0, false, 'malus aggravated ended_suspension ended_cancellation ended_claims
        ended_false'),
    ('decline', 1, false, 'area_13 area_93 area_monaco'),
    ('decline', 2, false, 'young_group young_class adult_group adult_class
        ratio_18_24 ratio_25_30'),
    ('decline', 3, false, 'short_history many_claims'),
    ('called', 0, false, 'not_yet_bought area_13 area_93 area_monaco'),
    ('called', 1, false, 'standard aggregator long_history'),
    ('called', 2, false, 'no_history gap_under_7 gap_under_30 history_0_35 short_history'),
    ('called', 3, false, 'young ratio_21_24'),
    ('called', 4, false, 'alcohol malus non_payment aggravated many_claims')
), met AS (
    SELECT job_number, report, number,
           if(needs_first AND NOT list_contains(raised, flags[1]), [],
               list_intersect(flags, raised))
               AS met
    FROM quote_flags, (SELECT *, regexp_split_to_array(listed, '\s+') AS flags FROM flag_groups)
), titles AS (
    SELECT job_number, report, number || '. ' || replace(unnest(met), '_', ' ') AS title FROM met
    UNION ALL
    SELECT job_number, report, number || if(len(met) > 0, '. At least one below conditions',
                                            '. None above condition respected') FROM met
    UNION ALL
    SELECT job_number, report, 'Total' FROM met WHERE number = 0
)
SELECT report, title, channels.channel, buckets.shown AS bucket, job_number, aggregator,
       named, bound,
       submitted_weight, called_weight, viewed_weight, lead_weight
FROM titles JOIN dated_weights USING (job_number),
     unnest(['total', if(aggregator, 'aggregator', 'organic')]) AS channels(channel),
     unnest(['Total', dated_weights.bucket]) AS buckets(shown)
WHERE report_date = if(report = 'detailed', DATE '2023-06-22', DATE '2023-06-20')
