-- Each submission with the day, flags and prospect that most other definitions start from.
SELECT *,
       submission_created_at::DATE AS quote_day,
       floor((quote_day - DATE '2022-12-12') / 7)::INT AS week_number,
       has_formulas IS TRUE AS viewed,
       (period_status = 'Bound') IS TRUE AS bound,
       is_from_aggregator IS TRUE AS aggregator,
       (ph_first_name LIKE '%anonymous%') IS TRUE AS anonymous,
       (ph_first_name NOT LIKE '%anonymous%') IS TRUE AS named,
       (vh_purchase_date - quote_day > 5) IS TRUE AS not_yet_bought,
       md_birthdate || '_' || vh_make || '_' || vh_model || '_' || md_postcode AS joined_key,
       coalesce(joined_key, job_number::VARCHAR) AS prospect_id,
       if(joined_key IS NULL, job_number,
          min(job_number) OVER (PARTITION BY md_birthdate, vh_make, vh_model, md_postcode))
              AS person
FROM submissions
