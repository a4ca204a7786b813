-- uses: report_lines
SELECT channel, title, bucket, count(*) AS quotes, sum(submitted_weight) AS submitted,
       sum(viewed_weight) AS viewed, sum(if(aggregator, named::INT, viewed_weight)) AS leads,
       count(*) FILTER (bound) AS policies
FROM report_lines WHERE report = 'detailed' GROUP BY ALL
