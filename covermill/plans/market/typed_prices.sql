-- Each saved answer of the tariff with its pure premiums read as numbers.
WITH parsed AS (
    SELECT *,
           [trim(text, ' ') FOR text IN [pp_rc, pp_vol, pp_inc, pp_bdg, pp_dom, pp_sdc]] AS texts,
           [if(regexp_full_match(text, '-?[0-9]+([.,][0-9]+)?'),
               try_cast(replace(text, ',', '.') AS DOUBLE), NULL) FOR text IN texts] AS pp
    FROM priced_quotes
)
SELECT line_id, id_client, file_month, cover, premium_ht, premium_ttc,
       pp[1] AS pp_rc, pp[2] AS pp_vol, pp[3] AS pp_inc,
       pp[4] AS pp_bdg, pp[5] AS pp_dom, pp[6] AS pp_sdc,
       coalesce(list_sum(pp), 0) AS pure_premium,
       (len([text FOR text IN texts IF text NOT IN ('', 'nan')]) - list_count(pp))::INT
           AS bad_fields
FROM parsed
