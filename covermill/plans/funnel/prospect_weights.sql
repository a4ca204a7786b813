-- uses: dated_weights
SELECT job_number, prospect_id, bucket, submitted_weight, viewed_weight, lead_weight, bound_weight,
       bound
FROM dated_weights WHERE report_date = DATE '2023-06-20'
