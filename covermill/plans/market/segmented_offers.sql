-- Each distinct offer with the marketing segment of its own answers.
SELECT DISTINCT *,
       CASE WHEN (auto_pri_his_bonus_taux <= 100) IS NOT TRUE THEN NULL
            WHEN annee_permis > 2020 AND annee_naissance BETWEEN 2002 AND 2005
                THEN '1. Jeune permis - 18-21 ans'
            WHEN annee_permis > 2020 AND annee_naissance < 2002 THEN '2. Jeune permis - > 21 ans'
            WHEN annee_permis <= 2020 AND auto_pri_his_assur_anteced >= 9 THEN '3. Standard'
            WHEN annee_permis <= 2020 AND auto_pri_his_assur_anteced < 9 THEN '4. Sans Antécédent'
       END AS segment
FROM market_offers
