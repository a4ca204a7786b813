"""Small edge-case input tables with many nulls, ties, duplicates, hot keys and boundary values.

All names, addresses and malformed strings are synthetic.
"""

from __future__ import annotations

import math
import random
import unicodedata
from collections.abc import Sequence
from datetime import date, timedelta
from typing import Any

from tests.support import Record

_POLICY_NUMBERS = [*(f"P{number}" for number in range(1, 40)), "P1 ", "p2", "", "É"]
_EMAILS = [
    *(f"u{number}@example.com" for number in range(150)),
    " U1@example.com",
    "",
    " ",
]
_AMOUNTS = [0, 0.01, 10, 99.99, 364, 500, 510, 517.5, 521.6, 1234.56, -50, 99999.99]
_TEXTS = [
    "plain",
    "",
    " padded ",
    'a "b"; c,d',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "é€😀",
    "nan",
]
_COVERS = ["tiers", "vol_incendie", "tous_risques", "tous_risques", "Tiers "]
_REASONS = [
    "Non Payment",
    "Claims",
    "False Declaration",
    "Driving License Suspension",
    "Driving License Cancellation",
    "Other",
]
_DOCUMENT_TYPES = [
    "Permis de conduire",
    "Certificat d’immatriculation",
    "Certificat d'immatriculation",
    "Contrat signe",
    "Permis de conduire un second conducteur",
    "Relevé d'information des différentes compagnies d'assurance",
    "",
]
_ACCIDENT_TYPES = [
    "BRIS DE GLACE REMPLACÉ",
    "BRIS DE GLACE RÉPARÉ",
    "CHOC ANIMAL SAUVAGE",
    "ACC 2 VTM SANS TIERS IDENTIFIÉ (DELIT DE FUITE)",
    "choc animal sauvage",
]
_CATEGORIES = ["a", "b", "c", "A", ""]


class _EdgeCaseRandom(random.Random):
    def one(self, values: Sequence[Any]) -> Any:
        """Return a random element of `values`, or None with 10% probability."""
        return None if self.random() < 0.1 else self.choice(values)

    def key(self, values: Sequence[Any]) -> Any:
        """Return a skewed key: the first value a third of the time, otherwise the same as `one`."""
        return values[0] if self.random() < 1 / 3 else self.one(values)

    def day(self, base_date: str | date, offsets: Sequence[int]) -> date | None:
        offset = self.one(offsets)
        return (
            None
            if offset is None
            else date.fromisoformat(str(base_date)) + timedelta(offset)
        )

    def time(self, base_date: str, offsets: Sequence[int]) -> str | None:
        day = self.day(base_date, offsets)
        return (
            day
            and f"{day} {self.choice(['00:00:00', '12:30:00.5', '23:59:59.999999'])}"
        )

    def history(self, **fields: Sequence[Any]) -> list | None:
        entries = [
            self.one([{name: self.one(values) for name, values in fields.items()}])
            for _ in range(self.choice([0, 0, 0, 1, 1, 2, 3]))
        ]
        return self.one([entries])

    def with_copies(self, rows: list[Record]) -> list[Record]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate all twelve input tables. Only their IDs are guaranteed to be valid."""
    rng = _EdgeCaseRandom(seed)
    return {
        "submissions": [
            _make_submission(rng, job_number)
            for job_number in rng.sample(range(-9, 2000), 900)
        ],
        "vehicles": [_make_vehicle(rng, index) for index in range(25)],
        "invoices": rng.with_copies([_make_invoice(rng) for _ in range(500)]),
        "claims": [_make_claim(rng, index) for index in range(300)],
        "pricing_watch": [
            {"policy_id": rng.key(range(60)), "counts": rng.one([1, 10, 11])}
            for _ in range(60)
        ],
        "bound_policies": [
            {
                "policy_number": rng.choice(_POLICY_NUMBERS),
                "issue_date": rng.one([None, "2023-06-01"]),
            }
            for _ in range(50)
        ],
        "policy_documents": [_make_document(rng) for _ in range(300)],
        "signatures": rng.with_copies([_make_signature(rng) for _ in range(200)]),
        "market_offers": rng.with_copies(
            [_make_offer(rng, index) for index in range(900)]
        ),
        "pricing_requests": [_make_pricing_request(rng) for _ in range(120)] + [{}],
        "priced_quotes": [_make_priced_quote(rng) for _ in range(600)],
        "feature_map": [_make_feature_mapping(rng) for _ in range(90)],
    }


def _to_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


def _make_submission(rng: _EdgeCaseRandom, job_number: int) -> Record:
    birthdate_offsets = [-round(365.2425 * age) for age in (24, 18, 19, 21, 25, 31, 51)]
    return {
        "job_number": job_number,
        "account_id": rng.key(range(200)),
        "policy_id": rng.one(range(60)),
        "policy_number": rng.key(_POLICY_NUMBERS[:-3]),
        "submission_created_at": rng.time(
            "2023-06-20", [*range(-12, 4), 0, -7, -30, -195, 15]
        ),
        "bind_date": rng.one([None, rng.day("2023-06-20", range(-14, 5))]),
        "period_start": rng.day("2023-07-01", [-1, 0, 1]),
        "policy_period_start": rng.day("2023-01-01", [0, 26, 27]),
        "policy_period_end": rng.day("2024-01-01", [0, 26]),
        "period_status": rng.one(
            ["Bound", "Quoted", "Declined", "Draft", "bound", "Bound "]
        ),
        "carrier_quote_id": rng.one(["Q", "", None]),
        "has_formulas": rng.one([True, True, False]),
        "is_from_aggregator": rng.one([True, False]),
        "utm_campaign": rng.one(["compare_a", "compare_a", "Compare_A", "Total", ""]),
        "online_offline": rng.one(_TEXTS),
        "ph_first_name": rng.one(["anonymous", "anonymous_2", "Anonymous", "Alix", ""]),
        "ph_email": rng.key(_EMAILS),
        "policy_risk_profile": rng.one(
            ["Young Driver", "Standard", "No Previous Insurance", "Total"]
        ),
        "reinsurer_segment": rng.one(
            ["1a. A", "1b. B", "2. C", "3. D", "3b. E", "4. F", "2", ""]
        ),
        "md_birthdate": rng.day("2023-07-01", birthdate_offsets),
        "md_license_date": rng.day("2023-07-01", [5, 0, -730, -731, -1461, -20000]),
        "md_license_country": rng.one(["FR", "FR", "DE", "GB", "fr"]),
        "md_crm_coefficient": rng.one([-1, 0, 0.5, 0.51, 0.6, 0.61, 0.99, 1, 1, 1.01]),
        "md_postcode": rng.key(["01230", "1230", "75001"]),
        "md_code_departement": rng.one(["01", "75", "13", "93", "98", "13 "]),
        "sd_driver_id": rng.one([None, 7]),
        "vh_sra_code": rng.key([f"V{number}" for number in range(28)]),
        "vh_make": rng.key(["A", "A_B"]),
        "vh_model": rng.key(["B_C", "C"]),
        "vh_license_plate": rng.one(
            [*map(str, range(300)), "ab-1", " AB-1", "é", "É", ""]
        ),
        "vh_circulation_date": rng.day("2023-07-01", [30, 0, -2191, -10958, -11323]),
        "vh_purchase_date": rng.day("2023-06-20", range(-8, 9)),
        "vh_insurance_end_date": rng.day("2023-07-01", [10, -7, -30, -400]),
        "vh_annual_km": rng.one([0, 5000, 12000]),
        "vh_usage": rng.one([*_CATEGORIES, "Tournee"]),
        **{
            name: rng.one(_CATEGORIES)
            for name in "package_name vh_parking vh_financing_method md_housing md_prefix".split()
        },
        "total_premium_rpt": rng.one(_AMOUNTS),
        "previous_claims": rng.history(
            category=_TEXTS, at_fault=[True, False], amount=_AMOUNTS
        ),
        "previous_insurers": rng.history(
            insurer_name=_TEXTS, months_insured=[-1, 1, 8, 9, 35]
        ),
        "previous_terminations": rng.history(
            event_date=["2020-02-29"], reason=_REASONS
        ),
        "previous_license_cancellations_suspensions": rng.history(
            reason=["Alcohol", "alcohol", "Points"], months_lost=[3]
        ),
    }


def _make_vehicle(rng: _EdgeCaseRandom, index: int) -> Record:
    return {
        "sra_identifiant": f"V{index}",
        "marque": rng.one(_TEXTS),
        "finition": rng.one(_TEXTS),
        "groupe": rng.one([20, 32, 33, 39, 40]),
        "classe": rng.one(["A", "K", "L", "S", "T", "a"]),
        "poids_a_sec": rng.one([749, 750, 849, 850, 1500]),
        "puissance_din_cv": rng.one([100, 100, 100, 0]),
        "vitesse_maxi": rng.one([180, 235, 236]),
    }


def _make_invoice(rng: _EdgeCaseRandom) -> Record:
    start_dates = [
        "2022-12-31",
        "2022-11-15",
        "2023-01-01",
        "2023-03-01",
        "2023-06-30",
        "2024-01-02",
    ]
    start_date = rng.choice(start_dates)
    return {
        "invoice_id": rng.key(range(300)) or 0,
        "policy_number": rng.key(_POLICY_NUMBERS),
        "invoice_number": rng.key([f"I{number}" for number in range(12)]),
        "policy_period_id": rng.key(range(5, 120)),
        "premium_ht_paid_to_insurer": rng.one(_AMOUNTS),
        "policy_period_effective_date": rng.one([start_date]),
        "policy_period_expiration_date": rng.day(start_date, [365, 366, 30]),
        "policy_period_cancellation_date": rng.one(
            [None, rng.day(start_date, [-3, 0, 1, 2, 3, 32])]
        ),
        "policy_period_bound_date": rng.day(start_date, [0, 0, -1, -40, 1, 800]),
        "is_cancellation": rng.one([False, False, True]),
        "update_time": rng.time("2023-09-01", [-200, -100, -1, 0, 5]),
    }


def _make_claim(rng: _EdgeCaseRandom, index: int) -> Record:
    loss_date = rng.choice(
        ["2022-12-31", "2023-01-05", "2023-02-01", "2023-06-30", "2025-01-01"]
    )
    return {
        "claim_id": f"C{index}",
        "policy_name": rng.key(_POLICY_NUMBERS),
        "claim_date": rng.one([loss_date]),
        "date_opened": rng.day(loss_date, [-40, 0, 1, 10, 11, 95]),
        "total_cost": rng.one(_AMOUNTS),
        "reserved": rng.one(_AMOUNTS),
        "phase": rng.one(["CLOTURE", "EN COURS"]),
        "status": rng.one(["OUVERT", "OUVERT", "CLOS", "ouvert"]),
        "nature": rng.one(["MATÉRIEL", _to_nfd("MATÉRIEL"), "CORPOREL", "MAT/CORP"]),
        "accident_type": rng.one(_ACCIDENT_TYPES),
    }


def _make_document(rng: _EdgeCaseRandom) -> Record:
    return {
        "policy_number": rng.key(_POLICY_NUMBERS),
        "period_start": rng.day("2023-06-20", [-56, -55, -54, 0]),
        "document_type": rng.one(_DOCUMENT_TYPES),
        "document_status": rng.one(
            ["Validé", "Validé", _to_nfd("Validé"), "En attente"]
        ),
        "is_validated": rng.one([True, False]),
        "document_sent_at": rng.time("2023-06-01", range(5)),
        "document_comments": rng.one(_TEXTS),
    }


def _make_signature(rng: _EdgeCaseRandom) -> Record:
    return {
        "recipient_email": rng.key(_EMAILS),
        "etat": rng.one(["Complété", "Complété", _to_nfd("Complété"), "Envoyé"]),
        "sent_at": rng.time("2023-06-01", range(20)),
    }


def _make_offer(rng: _EdgeCaseRandom, index: int) -> Record:
    return {
        "custom_offer_id": index * 7919 % 1009,
        "custom_qr_id": rng.key(range(90)) or 0,
        "requested_at": rng.time("2023-03-01", [-1, 0]),
        "assureur": rng.one(
            ["Assureur 10", "Assureur 46", "Assureur 1", "assureur 10", ""]
        ),
        "position_vue": rng.one([1, 2, 3, 4, 5, 5, 6]),
        "prix": rng.one(_AMOUNTS),
        "mediane": rng.one([500, 510]),
        "couverture_demandee": rng.one(_COVERS),
        "annee_naissance": rng.one([1960, 2001, 2002, 2005, 2006]),
        "annee_permis": rng.one([1990, 2020, 2021]),
        "annee_vehicule": rng.one([1993, 2017, 2023]),
        "auto_pri_his_bonus_taux": rng.one([50, 100, 100, 101]),
        "auto_pri_his_assur_anteced": rng.one([0, 8, 9, 36]),
        "nb_sinistres": rng.one([0, 0, 1]),
        "km_annuel": rng.one([5000, 12000]),
        **{
            name: rng.one(_CATEGORIES)
            for name in (
                "usage_vehicule",
                "stationnement",
                "financement",
                "logement",
                "civilite",
            )
        },
        "code_postal": rng.one(["01230", "1230.0", *_TEXTS]),
    }


def _make_pricing_request(rng: _EdgeCaseRandom) -> Record:
    numbers = [0.0, 0.5, 1.0, 12000.0, -1e-7, math.nan, math.inf, -math.inf]
    return {
        "id_client": rng.key(range(90)),
        "package_name": rng.one(["RC", "RC+", "TR", "TR", "rc", "nan", "", "a/b"]),
        "date_start": rng.day("2023-03-01", [0, -45000]),
        "beh_usage": rng.one([*_TEXTS, "NaN", "nan "]),
        "pol_crm_main_driver": rng.one(numbers),
        "pol_declared_annual_km": rng.one(numbers),
        "prep_note": rng.one(_TEXTS),
    }


def _make_priced_quote(rng: _EdgeCaseRandom) -> Record:
    raw_amounts = [
        "12.50",
        "12,50",
        " 300 ",
        "-1,5",
        "0",
        "",
        "nan",
        "1e3",
        ".5",
        "1,2.3",
        "7\n",
        "٣",
    ]
    return {
        "id_client": rng.key(range(95)),
        "file_month": rng.choice(["2023-02", "2023-03"]),
        "cover": rng.choice(_COVERS),
        "premium_ht": rng.one([0, 400, 400.01, 1000]),
        "premium_ttc": rng.one([0, 500, 500, 1250.37]),
        **{name: rng.one(raw_amounts) for name in ("pp_rc", "pp_vol", "pp_sdc")},
        "message": rng.one(_TEXTS),
    }


def _make_feature_mapping(rng: _EdgeCaseRandom) -> Record:
    return {
        "feature": rng.one(
            ["cover", "usage", "parking", "financing", "housing", "title"]
        ),
        "origin": rng.one(["quote", "market"]),
        "raw_value": rng.one(_CATEGORIES),
        "shared_value": rng.one(["a", "x", "y", "Z"]),
    }
