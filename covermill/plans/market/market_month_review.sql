-- uses: segmented_offers, typed_prices
WITH offers AS (
    SELECT *, strftime(requested_at, '%Y-%m') AS market_month
    FROM segmented_offers WHERE requested_at IS NOT NULL
), asked AS (
    SELECT market_month, custom_qr_id, first(couverture_demandee ORDER BY custom_offer_id) AS cover,
           first(segment ORDER BY custom_offer_id) AS segment,
           min(prix) FILTER (position_vue = 5) AS fifth,
           first(prix ORDER BY position_vue NULLS LAST, prix NULLS LAST)
               FILTER (assureur IN ('Assureur 10', 'Assureur 46')) AS rival
    FROM offers GROUP BY ALL
), answers AS (
    SELECT file_month AS market_month, id_client AS custom_qr_id, cover, premium_ht, premium_ttc,
           pure_premium
    FROM typed_prices WHERE premium_ht IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_month, id_client, cover ORDER BY line_id DESC) = 1
), placed AS (
    SELECT *, premium_ttc + CASE segment[1] WHEN '1' THEN 21.60 WHEN '2' THEN 21.60
                                 WHEN '3' THEN 17.50 WHEN '4' THEN 25 ELSE 0 END AS ours,
           (ours <= fifth) IS TRUE AS wins
    FROM asked LEFT JOIN answers USING (market_month, custom_qr_id, cover)
), monthly AS (
    SELECT market_month, cover, segment, count(*) AS requests, count(premium_ht) AS priced,
           count(*) FILTER (wins) AS own_top5, count(rival) AS benchmark_top5,
           count(rival) FILTER (premium_ht IS NOT NULL AND NOT wins) AS only_benchmark,
           count(*) FILTER (wins AND rival IS NULL) AS only_own, own_top5 / requests AS top5_share,
           avg(ours - rival) AS mean_gap,
           sum(pure_premium) / nullif(sum(premium_ht), 0) AS expected_loss_ratio
    FROM placed GROUP BY market_month, cover, segment
)
SELECT m.* EXCLUDE (mean_gap, expected_loss_ratio), earlier.top5_share AS previous_top5_share,
       m.mean_gap, m.expected_loss_ratio
FROM monthly AS m LEFT JOIN monthly AS earlier
  ON earlier.market_month = strftime(strptime(m.market_month, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m')
 AND earlier.cover IS NOT DISTINCT FROM m.cover AND earlier.segment IS NOT DISTINCT FROM m.segment
