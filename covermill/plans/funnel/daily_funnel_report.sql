-- uses: report_lines, pending_conversion
SELECT channel, title, bucket, count(*) AS quotes, sum(submitted_weight) AS submitted,
       sum(viewed_weight) AS viewed, sum(lead_weight) AS leads,
       count(*) FILTER (bound) AS policies, sum(probability) AS pending
FROM report_lines JOIN pending_conversion USING (job_number)
WHERE report = 'daily' GROUP BY ALL
