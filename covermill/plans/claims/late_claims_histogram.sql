WITH dated AS (
    SELECT coalesce(claim_date, date_opened) AS lost, date_opened AS opened
    FROM claims WHERE date_opened IS NOT NULL
), binned AS (
    SELECT if(lost = max(lost) OVER (), 29,
              30 * (lost - min(lost) OVER ()) // nullif(max(lost) OVER () - min(lost) OVER (), 0)
           )::INT AS loss_bin,
           if(opened = max(opened) OVER (), 29,
              30 * (opened - min(opened) OVER ())
                  // nullif(max(opened) OVER () - min(opened) OVER (), 0)
           )::INT AS opened_bin,
           opened - lost > 10 AS late
    FROM dated
)
SELECT loss_bin, opened_bin, count(*) AS claim_count, count(*) FILTER (late) AS late_count
FROM binned GROUP BY ALL
