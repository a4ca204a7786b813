-- uses: report_lines
SELECT title, bucket, count(*) AS quotes, sum(called_weight) AS submitted,
       sum(viewed_weight) AS viewed, count(*) FILTER (bound) AS policies
FROM report_lines WHERE report = 'called' AND channel = 'total' GROUP BY ALL
