-- uses: typed_prices
WITH best AS (
    SELECT id_client, cover, premium_ht::DOUBLE AS ht, premium_ttc::DOUBLE AS ttc,
           pure_premium AS pp
    FROM typed_prices
    QUALIFY row_number() OVER (
        PARTITION BY id_client, cover ORDER BY premium_ht IS NULL, line_id DESC) = 1
)
SELECT custom_qr_id, a.ht AS ht_tiers, a.ttc AS ttc_tiers, a.pp AS pp_tiers,
       b.ht AS ht_vol_incendie, b.ttc AS ttc_vol_incendie, b.pp AS pp_vol_incendie,
       c.ht AS ht_tous_risques, c.ttc AS ttc_tous_risques, c.pp AS pp_tous_risques
FROM (SELECT DISTINCT custom_qr_id FROM market_offers)
LEFT JOIN best AS a ON a.id_client = custom_qr_id AND a.cover = 'tiers'
LEFT JOIN best AS b ON b.id_client = custom_qr_id AND b.cover = 'vol_incendie'
LEFT JOIN best AS c ON c.id_client = custom_qr_id AND c.cover = 'tous_risques'
