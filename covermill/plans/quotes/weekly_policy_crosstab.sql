-- uses: quote_facts
SELECT week_number,
       nullif(count(*) FILTER (reinsurer_segment LIKE '1a.%'), 0) AS seg_1a,
       nullif(count(*) FILTER (reinsurer_segment LIKE '1b.%'), 0) AS seg_1b,
       nullif(count(*) FILTER (reinsurer_segment LIKE '2.%'), 0) AS seg_2,
       nullif(count(*) FILTER (reinsurer_segment LIKE '3.%'), 0) AS seg_3,
       nullif(count(*) FILTER (reinsurer_segment LIKE '3b.%'), 0) AS seg_3b,
       nullif(count(*) FILTER (reinsurer_segment LIKE '4.%'), 0) AS seg_4
FROM quote_facts
WHERE bound AND week_number IS NOT NULL AND reinsurer_segment IS NOT NULL
GROUP BY ALL
