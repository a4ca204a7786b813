-- uses: policies
WITH files AS (
    SELECT p.*,
           EXISTS (FROM bound_policies AS b
                   WHERE b.policy_number = p.policy_number AND issue_date IS NOT NULL) AS issued,
           EXISTS (FROM signatures WHERE recipient_email = ph_email AND etat = 'Complété') AS signed
    FROM policies AS p
), checked AS (
    SELECT document_id, policy_number, document_type, issued, signed,
           (document_status = 'Validé' OR document_type = 'Contrat signe' AND signed) IS TRUE
               AS validated,
           (document_type IN ('Permis de conduire', 'Certificat d’immatriculation', 'Contrat signe')
            OR document_type = 'Permis de conduire un second conducteur'
                AND sd_driver_id IS NOT NULL
            OR document_type = 'Relevé d''information des différentes compagnies d''assurance'
               AND (md_crm_coefficient = 1
                    AND policy_risk_profile IN ('No Previous Insurance', 'Young Driver'))
                        IS NOT TRUE
           ) IS TRUE AS mandatory,
           mandatory AND NOT validated AS pending,
           d.period_start + 55 AS deadline,
           (deadline - DATE '2023-06-20')::INT AS days_left
    FROM policy_documents AS d JOIN files USING (policy_number)
)
SELECT *,
       count(*) FILTER (mandatory) OVER same_policy AS n_mandatory,
       count(*) FILTER (validated) OVER same_policy AS n_validated,
       count(*) FILTER (pending) OVER same_policy AS n_pending,
       n_pending > 0 AS policy_pending
FROM checked
WINDOW same_policy AS (PARTITION BY policy_number)
