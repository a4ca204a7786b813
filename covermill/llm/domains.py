"""Probabilistic domain classification of documents, trained on labelled documents.

All document processing uses built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.llm.frames import bounded_sample, deterministic_rand, text_or_empty
from covermill.workspace import stage

# A term is a domain marker if, at the lower confidence bound (two standard errors below the
# estimate), it is still twice as common in that domain as in the others.
_STANDARD_ERRORS = 2
_MIN_LOG_RATIO = log(2)


@dataclass(frozen=True)
class DomainClassifier:
    """Classifier using naive Bayes log-count ratios, calibrated by softmax regression.

    A document's evidence for a domain is the sum of the ratios of that domain's marker terms in the
    document. Uncalibrated naive Bayes is highly overconfident, which would bias expected values.
    """

    domains: tuple[str, ...]
    markers: DataFrame
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> DomainClassifier:
        """Train on a uniform sample of at most `max_examples` rows of `labels` (doc_id, domain).

        Half of the sample selects the markers (every term that passes the log-ratio test), and the
        other half is held out for calibration. Labels with a null or no matching document are
        ignored, and a document with several labels uses the first by name. If there are no labels,
        the classifier has no domains.
        """
        valid_labels = labels.selectExpr(
            "bigint(doc_id) AS doc_id", "string(domain) AS domain"
        ).dropna()
        sampled_labels = bounded_sample(valid_labels, "doc_id", max_examples)
        sampled_labels = sampled_labels.groupBy("doc_id").agg(
            F.min("domain").alias("domain")
        )
        examples = _with_terms(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        examples = stage(
            examples.withColumn(
                "calibrates", deterministic_rand("doc_id", "calibration") < 0.5
            )
        )
        train_counts = examples.groupBy("domain").agg(F.count_if(~F.col("calibrates")))
        domain_sizes = dict(sorted(train_counts.collect()))
        domains = tuple(domain_sizes)
        markers = stage(
            _select_marker_terms(examples.where("NOT calibrates"), domain_sizes)
        )
        held_out = _compute_domain_evidence(
            examples.where("calibrates"), markers, len(domains), "domain"
        )
        calibration_rows = sorted(
            held_out.select("doc_id", "domain", "evidence").collect()
        )
        features = np.array([[1.0, *row.evidence] for row in calibration_rows])
        targets = np.array(
            [[row.domain == domain for domain in domains] for row in calibration_rows]
        )
        coefficients = _fit_softmax_regression(
            features.reshape(len(calibration_rows), len(domains) + 1),
            targets.reshape(len(calibration_rows), len(domains)),
        )
        return cls(domains, markers, coefficients)

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return each doc_id's token count (`tokens`) and `posteriors`, in `domains` order.

        The full text is tokenized on whitespace; a null text has no tokens. Rows that share a
        doc_id, including null, are treated as one document.
        """
        tokenized = _with_terms(docs.select("doc_id", "text"))
        scored = _compute_domain_evidence(tokenized, self.markers, len(self.domains))
        logits = [
            sum(
                (F.col("evidence")[i] * weight for i, weight in enumerate(weights)),
                F.lit(intercept),
            )
            for intercept, *weights in self.coefficients.T.tolist()
        ]
        return (
            scored.withColumn("logits", F.array(*logits).cast("array<double>"))
            .withColumn(
                "odds", F.expr("transform(logits, x -> exp(x - array_max(logits)))")
            )
            .withColumn("total", F.expr("aggregate(odds, 0D, (a, b) -> a + b)"))
            .selectExpr(
                "doc_id", "tokens", "transform(odds, x -> x / total) AS posteriors"
            )
        )


def _with_terms(docs: DataFrame) -> DataFrame:
    """Replace the text column with its token count and distinct terms.

    The first term is a synthetic feature: the type-token ratio, binned into tenths, which
    identifies repetitive text.
    """
    diversity_term_sql = (
        "concat('variety ', int(10 * size(terms) / greatest(tokens, 1)))"
    )
    return (
        docs.withColumn("text", F.array_remove(F.split(text_or_empty(), r"\s+"), ""))
        .withColumns(
            {"tokens": F.size("text").cast("long"), "terms": F.array_distinct("text")}
        )
        .withColumn("terms", F.expr(f"concat(array({diversity_term_sql}), terms)"))
        .drop("text")
    )


def _select_marker_terms(
    examples: DataFrame, domain_sizes: dict[str, int]
) -> DataFrame:
    """Return the term hash, domain index and log-ratio lower bound of every marker."""
    domain_terms = examples.select("domain", F.explode("terms").alias("term"))
    domain_counts = [F.count_if(F.col("domain") == domain) for domain in domain_sizes]
    term_counts = domain_terms.groupBy(F.xxhash64("term").alias("term")).agg(
        F.count("*").alias("anywhere"),
        F.array(*domain_counts).cast("array<long>").alias("tallies"),
    )
    domain_size = F.lit(list(domain_sizes.values())).cast("array<long>")[F.col("place")]
    in_domain = F.col("inside") + 0.5
    out_of_domain = F.col("anywhere") - F.col("inside") + 0.5
    log_ratio = F.log(in_domain / (domain_size + 1)) - F.log(
        out_of_domain / (sum(domain_sizes.values()) - domain_size + 1)
    )
    return (
        term_counts.select(
            "term", "anywhere", F.posexplode("tallies").alias("place", "inside")
        )
        .withColumn(
            "ratio",
            log_ratio - _STANDARD_ERRORS * F.sqrt(1 / in_domain + 1 / out_of_domain),
        )
        .where((F.col("inside") > 1) & (F.col("ratio") > _MIN_LOG_RATIO))
        .select("term", "place", "ratio")
    )


def _compute_domain_evidence(
    docs: DataFrame, markers: DataFrame, num_domains: int, *passthrough_columns: str
) -> DataFrame:
    """Return each document's token count and its log-scaled evidence for each domain.

    The markers are staged, so Spark knows their size. If they are small enough to broadcast,
    terms are aggregated map-side and only one row per document is shuffled.
    """
    terms = docs.select("*", F.posexplode_outer("terms").alias("at", "word"))
    joined = terms.join(markers, F.xxhash64("word") == F.col("term"), "left")
    evidence_exprs = [
        F.expr(f"log1p(sum(if(place = {index}, ratio, 0D)))")
        for index in range(num_domains)
    ]
    return (
        joined.where("at = 0 OR ratio IS NOT NULL")
        .groupBy("doc_id", *passthrough_columns)
        .agg(
            F.expr("sum(if(at = 0, tokens, 0)) AS tokens"),
            F.array(*evidence_exprs).cast("array<double>").alias("evidence"),
        )
    )


def _fit_softmax_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit coefficients with a small L2 penalty, using Newton steps with a fixed Hessian bound."""
    l2_penalty = 0.1
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 2 + l2_penalty * np.eye(features.shape[1])
    )
    coefficients = np.zeros((features.shape[1], targets.shape[1]))
    for _ in range(500):
        logits = features @ coefficients
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        coefficients -= inverse_hessian_bound @ (
            features.T @ errors + l2_penalty * coefficients
        )
    return coefficients
