-- uses: bulk_pricing, market_positioning
WITH answers AS (
    SELECT request_id, r.id_client AS custom_qr_id, premium_ht, premium_ttc,
           CASE package_name WHEN 'RC' THEN 'tiers' WHEN 'RC+' THEN 'vol_incendie'
                WHEN 'TR' THEN 'tous_risques' END AS cover,
           300 * pol_crm_main_driver AS pp_rc,
           if(opt_glass_breakage = 'Oui', 40, NULL)::DOUBLE AS pp_bdg,
           if(opt_damage = 'Oui', 170, NULL)::DOUBLE AS pp_dom
    FROM bulk_pricing JOIN pricing_requests AS r USING (request_id)
    WHERE ok
    QUALIFY row_number() OVER (PARTITION BY r.id_client, package_name ORDER BY request_id DESC) = 1
)
SELECT custom_qr_id, cover, own_top5 AS old_top5, request_id, premium_ht, pp_rc, pp_bdg, pp_dom,
       pp_rc + coalesce(pp_bdg, 0) + coalesce(pp_dom, 0) AS pure_premium,
       round(premium_ttc + CASE segment[1] WHEN '1' THEN 21.60 WHEN '2' THEN 21.60
                                WHEN '3' THEN 17.50 WHEN '4' THEN 25 ELSE 0 END, 6) AS new_price,
       (pp_rc + coalesce(pp_bdg, 0) + coalesce(pp_dom, 0)) / nullif(premium_ht, 0) AS new_elr,
       (new_price <= rank5_price) IS TRUE AS new_top5
FROM market_positioning LEFT JOIN answers USING (custom_qr_id, cover)
