-- uses: quote_facts
SELECT job_number, viewed, max(viewed) OVER (PARTITION BY person) AS prospect_viewed,
       1 / count(*) OVER (PARTITION BY person) AS weight, week_number,
       if(('0x' || md5('0:' || job_number)[:8])::BIGINT / 2 ** 32 < 0.2, 'test', 'train') AS split
FROM quote_facts
WHERE quote_day IS NULL OR quote_day <= DATE '2023-06-20'
