-- uses: prospect_lags
WITH members AS (
    SELECT population, lag_days,
           min(lag_days) OVER (PARTITION BY population) AS low,
           max(lag_days) OVER (PARTITION BY population) AS high
    FROM prospect_lags, (VALUES ('all'), ('not_yet_bought'), ('anonymous')) AS p(population)
    WHERE bound AND CASE population WHEN 'all' THEN true WHEN 'anonymous' THEN anonymous
                         ELSE not_yet_bought END
)
SELECT population, bin::INT AS bin_index,
       low + (high - low) * bin / 30 AS bin_low, low + (high - low) * (bin + 1) / 30 AS bin_high,
       count(*) FILTER (bin = if(lag_days = high, 29,
           30 * (lag_days - low) // nullif(high - low, 0)))
           AS prospects
FROM members, range(30) AS bins(bin)
GROUP BY ALL
