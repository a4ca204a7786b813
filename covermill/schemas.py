"""Input table schemas, with columns in file order.

Timestamps are timezone-naive and represent UTC. HT amounts exclude tax; TTC amounts include it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from covermill.errors import SchemaError
from covermill.functions.columns import quoted

Schema = Mapping[str, str]

MONEY = "decimal(12,2)"

# One row per quote request. ph_: policyholder, md_: main driver, sd_: second driver, vh_: vehicle.
SUBMISSIONS: Schema = {
    "job_number": "bigint",
    "account_id": "bigint",
    "policy_id": "bigint",
    "policy_number": "string",
    "submission_created_at": "timestamp_ntz",
    "bind_date": "date",
    "period_start": "date",
    "policy_period_start": "date",
    "policy_period_end": "date",
    "period_status": "string",
    "carrier_quote_id": "string",
    "has_formulas": "boolean",
    "is_from_aggregator": "boolean",
    "utm_campaign": "string",
    "online_offline": "string",
    "ph_first_name": "string",
    "ph_last_name": "string",
    "ph_email": "string",
    "ph_phone": "string",
    "policy_risk_profile": "string",
    "reinsurer_segment": "string",
    "md_prefix": "string",
    "md_birthdate": "date",
    "md_license_date": "date",
    "md_license_country": "string",
    "md_crm_coefficient": "decimal(5,2)",
    "md_postcode": "string",
    "md_code_departement": "string",
    "md_housing": "string",
    "sd_driver_id": "bigint",
    "vh_sra_code": "string",
    "vh_make": "string",
    "vh_model": "string",
    "vh_license_plate": "string",
    "vh_circulation_date": "date",
    "vh_purchase_date": "date",
    "vh_insurance_end_date": "date",
    "vh_annual_km": "int",
    "vh_usage": "string",
    "vh_parking": "string",
    "vh_financing_method": "string",
    "package_name": "string",
    "total_premium_rpt": MONEY,
    "previous_claims": (
        f"array<struct<event_date:date,category:string,at_fault:boolean,amount:{MONEY}>>"
    ),
    "previous_insurers": "array<struct<event_date:date,insurer_name:string,months_insured:int>>",
    "previous_terminations": "array<struct<event_date:date,reason:string>>",
    "previous_license_cancellations_suspensions": (
        "array<struct<event_date:date,reason:string,months_lost:int>>"
    ),
}

# The nested array columns of a submission.
HISTORY_COLUMNS = tuple(
    name for name, dtype in SUBMISSIONS.items() if dtype.startswith("array")
)

# One row per vehicle variant in the industry catalogue.
VEHICLES: Schema = {
    "sra_identifiant": "string",
    "marque": "string",
    "modele": "string",
    "finition": "string",
    "groupe": "int",
    "classe": "string",
    "poids_a_sec": "int",
    "puissance_din_cv": "int",
    "vitesse_maxi": "int",
}

# One row per version of a billed or planned invoice.
INVOICES: Schema = {
    "invoice_id": "bigint",
    "policy_number": "string",
    "invoice_number": "string",
    "policy_period_id": "bigint",
    "premium_ht_paid_to_insurer": MONEY,
    "premium_ht": MONEY,
    "invoice_amount": MONEY,
    "policy_period_effective_date": "date",
    "policy_period_expiration_date": "date",
    "policy_period_cancellation_date": "date",
    "policy_period_bound_date": "date",
    "policy_period_payment_plan": "string",
    "bill_date": "date",
    "is_cancellation": "boolean",
    "update_time": "timestamp_ntz",
}

# One row per claim; policy_name holds the policy number.
CLAIMS: Schema = {
    "claim_id": "string",
    "policy_name": "string",
    "claim_date": "date",
    "date_opened": "date",
    "total_cost": MONEY,
    "paid": MONEY,
    "reserved": MONEY,
    "recovered": MONEY,
    "phase": "string",
    "status": "string",
    "nature": "string",
    "accident_type": "string",
    "circumstances": "string",
}

# Number of quotes requested by the holder of each policy.
PRICING_WATCH: Schema = {"policy_id": "bigint", "counts": "bigint"}

# Policy issuance records; issue_date is null until the policy is issued.
BOUND_POLICIES: Schema = {"policy_number": "string", "issue_date": "date"}

# One row per document requested from a policyholder.
POLICY_DOCUMENTS: Schema = {
    "document_id": "bigint",
    "policy_number": "string",
    "period_start": "date",
    "document_type": "string",
    "document_status": "string",
    "is_mandatory": "boolean",
    "is_validated": "boolean",
    "document_sent_at": "timestamp_ntz",
    "document_received_at": "timestamp_ntz",
    "document_validated_at": "timestamp_ntz",
    "document_comments": "string",
}

# One row per recipient of an e-signature envelope.
SIGNATURES: Schema = {
    "envelope_id": "string",
    "recipient_email": "string",
    "etat": "string",
    "sent_at": "timestamp_ntz",
}

# One row per competitor offer on a comparison site, with its request's form data (custom_qr_id).
MARKET_OFFERS: Schema = {
    "custom_offer_id": "bigint",
    "custom_qr_id": "bigint",
    "requested_at": "timestamp_ntz",
    "assureur": "string",
    "position_vue": "int",
    "prix": MONEY,
    "mediane": MONEY,
    "couverture_demandee": "string",
    "annee_naissance": "int",
    "annee_permis": "int",
    "annee_vehicule": "int",
    "auto_pri_his_bonus_taux": "int",
    "auto_pri_his_assur_anteced": "int",
    "nb_sinistres": "int",
    "km_annuel": "int",
    "usage_vehicule": "string",
    "stationnement": "string",
    "financement": "string",
    "logement": "string",
    "civilite": "string",
    "code_postal": "string",
}

# One row per market request and cover, prepared as tariff input.
PRICING_REQUESTS: Schema = {
    "request_id": "bigint",
    "id_client": "bigint",
    "package_name": "string",
    "id_vehicule": "string",
    "reg_code_insee": "string",
    "date_start": "date",
    "date_birth": "date",
    "date_license": "date",
    "date_veh_immat": "date",
    "beh_usage": "string",
    "beh_type_garage": "string",
    "per_purchase_mode": "string",
    "pol_antecedent": "double",
    "pol_crm_main_driver": "double",
    "pol_crm_second_driver": "double",
    "pol_declared_annual_km": "double",
    "opt_glass_breakage": "string",
    "opt_damage": "string",
    "cla_date_0": "string",
    "cla_category_0": "string",
    "cla_date_1": "string",
    "cla_category_1": "string",
    "prep_note": "string",
}

# One row per saved tariff response. pp_: pure premium per guarantee, stored as a string.
PRICED_QUOTES: Schema = {
    "line_id": "bigint",
    "id_client": "bigint",
    "file_month": "string",
    "cover": "string",
    "premium_ht": MONEY,
    "premium_ttc": MONEY,
    "pp_rc": "string",
    "pp_vol": "string",
    "pp_inc": "string",
    "pp_bdg": "string",
    "pp_dom": "string",
    "pp_sdc": "string",
    "message": "string",
}

# Maps the categorical values of quotes and market requests to shared categories.
FEATURE_MAP: Schema = {
    "feature": "string",
    "origin": "string",
    "raw_value": "string",
    "shared_value": "string",
}

TABLES: Mapping[str, Schema] = {
    "submissions": SUBMISSIONS,
    "vehicles": VEHICLES,
    "invoices": INVOICES,
    "claims": CLAIMS,
    "pricing_watch": PRICING_WATCH,
    "bound_policies": BOUND_POLICIES,
    "policy_documents": POLICY_DOCUMENTS,
    "signatures": SIGNATURES,
    "market_offers": MARKET_OFFERS,
    "pricing_requests": PRICING_REQUESTS,
    "priced_quotes": PRICED_QUOTES,
    "feature_map": FEATURE_MAP,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `SchemaError` if `source` is missing any required columns, listing all of them."""
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing)}")
