"""Hierarchical language identification: predict the family, then the language within it."""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import tanh

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.llm.batches import map_records
from covermill.llm.frames import deterministic_rand, compute_sampling_fraction
from covermill.operators.reshape import create_literal_df

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_CHARS_AT_ONCE = 1 << 20
_MARK, _LETTER = 1, 2
# ID of the top-level classifier, which predicts the language family.
_TOP_LEVEL = -1

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-one linear support vector machines (SVMs) over hashed character n-grams.

    `families` lists the trained languages by family. `machines` holds a weight matrix, with one
    column per class pair, for the top-level classifier and for each multi-language family. A text
    is therefore scored only by the top-level SVMs and those of its predicted family.
    """

    families: list[list[str]]
    machines: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        examples_per_language: int = 2000,
        max_machines: int = 1000,
    ) -> LanguageModel:
        """Train on (doc_id, text, lang), using at most `examples_per_language` rows per language.

        Each SVM is trained in its own task, on at most that many examples per class. The weights
        take 256 KiB per SVM and are broadcast to every executor, so `ValueError` is raised if more
        than `max_machines` SVMs are needed. To avoid this, group more labels into `families`.

        Rows with a null label or no letters are ignored, and duplicate rows each count. A model
        with no training data predicts undetermined for every text.
        """
        spark = docs.sparkSession
        labelled_df = docs.selectExpr(
            "doc_id", "string(text) AS text", "string(lang) AS lang"
        ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        # n languages need at least n - 1 SVMs, so any more rows would fail the limit check anyway.
        lang_counts = dict(labelled_df.groupBy("lang").count().take(max_machines + 2))
        lang_groups = _group_by_family(lang_counts, families)
        classifier_classes = {_TOP_LEVEL: lang_groups} | {
            family_idx: [[lang] for lang in family]
            for family_idx, family in enumerate(lang_groups)
        }
        class_pairs = {
            clf_id: list(combinations(classes, 2))
            for clf_id, classes in classifier_classes.items()
        }
        if sum(map(len, class_pairs.values())) > max_machines:
            raise ValueError(f"The labels need more than {max_machines} machines")

        assignments_df = create_literal_df(
            spark,
            [
                (
                    clf_id,
                    pair_idx,
                    sign,
                    lang,
                    -(-examples_per_language // len(class_langs)),
                )
                for clf_id, pairs in class_pairs.items()
                for pair_idx, pair in enumerate(pairs)
                for sign, class_langs in zip((1, -1), pair, strict=True)
                for lang in class_langs
            ],
            "contest int, pair int, sign int, lang string, quota int",
        )
        weights_df = (
            _sample_training_examples(labelled_df, lang_counts, examples_per_language)
            .join(F.broadcast(assignments_df), "lang")
            .where("place <= quota")
            .groupBy("contest", "pair")
            .applyInArrow(_train_svm, "contest int, pair int, weights binary")
        )
        weight_matrices = {
            clf_id: np.zeros((1 << _FEATURE_BITS, len(pairs)), np.float32)
            for clf_id, pairs in class_pairs.items()
        }
        for clf_id, pair_idx, weights in weights_df.collect():
            weight_matrices[clf_id][:, pair_idx] = np.frombuffer(weights, np.float32)
        return cls(lang_groups, weight_matrices)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with lang_pred and score added or replaced, based on the full `text`.

        The score ranges from 0 to 1 and increases with the smallest pairwise margin of the predicted
        family and language. 0 is a tie, resolved to the first label alphabetically, and a typical
        training example scores above 0.9. Text that is null or has no letters gets `und` and 0.
        """
        model = (self.families, self.machines, _build_character_class_table())
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                _predict_language(text.as_py(), *broadcast_model.value)
                for text in texts
            ]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        prediction = predict_batch(F.col("text").cast("string"))
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float = 0.05,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Keep rows scoring at least `min_score` in a trained language, or in `languages` if set."""
        predictions_df = self.predict(docs.select("text", F.struct("*").alias("doc")))
        is_allowed = (
            F.lit(True) if languages is None else F.col("lang_pred").isin(*languages)
        )
        is_confident = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("score") >= min_score
        )
        return predictions_df.where(is_confident & is_allowed).select("doc.*")


def _group_by_family(
    labels: Mapping[str, int], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_lang = {
        lang: (name,) for name, members in families.items() for lang in members
    }
    labels_by_family = defaultdict(list)
    for label in sorted(labels):
        labels_by_family[family_by_lang.get(label, label)].append(label)
    return list(labels_by_family.values())


def _sample_training_examples(
    labelled_df: DataFrame, lang_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample each language uniformly and extract features. `place` is the 1-based rank within it."""
    char_classes = _build_character_class_table()
    fractions_df = create_literal_df(
        labelled_df.sparkSession,
        [
            (lang, compute_sampling_fraction(sample_size, count))
            for lang, count in lang_counts.items()
        ],
        "lang string, share double",
    )
    sampled_df = (
        labelled_df.withColumn("ticket", deterministic_rand("doc_id", "language"))
        .join(F.broadcast(fractions_df), "lang")
        .where("ticket < share")
    )

    def featurize_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, sample_key, text in rows:
            if features := _extract_features(text, char_classes):
                yield lang, sample_key, features[0].astype(
                    np.uint16
                ).tobytes(), features[1].tobytes()

    features_df = map_records(
        sampled_df.select("lang", "ticket", "text"),
        featurize_rows,
        "lang string, ticket double, columns binary, values binary",
    )
    lang_window = Window.partitionBy("lang").orderBy("ticket", "values")
    return features_df.withColumn("place", F.row_number().over(lang_window))


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table classifying each code point as a letter, combining mark or neither."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.fromiter(
        (class_by_category.get(category, 0) for category in categories), np.uint8
    )


def _extract_features(text: str | None, char_classes: np.ndarray) -> Features | None:
    """Return hashed character n-gram indices and the square roots of their relative frequencies.

    Returns None if the text has no letters.
    """
    code_points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    text_classes = char_classes.take(code_points)
    if text_classes.max() < _LETTER:
        return None
    # Collapse each run of digits, punctuation, symbols and whitespace into a single space.
    in_word = text_classes > 0
    code_points = np.where(in_word, code_points, np.uint32(32))[
        in_word | np.append(True, in_word[:-1])
    ]

    chunk_indices, chunk_counts = [], []
    for start in range(0, len(code_points), _CHARS_AT_ONCE):
        window = code_points[start : start + _CHARS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        hashes = np.ones(len(window) + 1, np.uint32)
        ngrams = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] * np.uint32(0x01000193) + window[offset:]
            ) * np.uint32(0x9E3779B1)
            ngrams.append(hashes[:_CHARS_AT_ONCE] >> np.uint32(32 - _FEATURE_BITS))
        indices, counts = np.unique(np.concatenate(ngrams), return_counts=True)
        chunk_indices.append(indices)
        chunk_counts.append(counts)
    if len(chunk_indices) > 1:
        totals = np.bincount(
            np.concatenate(chunk_indices), np.concatenate(chunk_counts)
        )
        indices = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _train_svm(examples: pa.Table) -> pa.Table:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes contribute equally regardless of their size.
    """
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    signs = examples["sign"].to_pylist()
    indices = [
        np.frombuffer(data, np.uint16) for data in examples["columns"].to_pylist()
    ]
    values = [
        np.frombuffer(data, np.float32) for data in examples["values"].to_pylist()
    ]
    upper_bounds = {sign: len(signs) / signs.count(sign) for sign in set(signs)}
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(30):
        max_step = 0.0
        for row in rng.permutation(len(signs)).tolist():
            margin = signs[row] * float(weights.take(indices[row]) @ values[row])
            # Features have unit L2 norm, so this is the optimal dual value, clipped to its bounds.
            step = (
                min(max(duals[row] + 1 - margin, 0), upper_bounds[signs[row]])
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices[row]] += step * signs[row] * values[row]
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return examples.select(["contest", "pair"])[:1].append_column(
        "weights", [[weights.tobytes()]]
    )


def _predict_language(
    text: str | None,
    families: list[list[str]],
    weight_matrices: dict[int, np.ndarray],
    char_classes: np.ndarray,
) -> tuple[str, float]:
    features = _extract_features(text, char_classes)
    if not features or not families:
        return UNDETERMINED, 0.0
    family_idx, family_margin = _predict_one_vs_one(
        features, weight_matrices[_TOP_LEVEL], len(families)
    )
    lang_idx, lang_margin = _predict_one_vs_one(
        features, weight_matrices[family_idx], len(families[family_idx])
    )
    return families[family_idx][lang_idx], tanh(
        2 * max(0.0, min(family_margin, lang_margin))
    )


def _predict_one_vs_one(
    features: Features, weights: np.ndarray, num_classes: int
) -> tuple[int, float]:
    """Return the class with the most pairwise votes and its minimum margin, which breaks ties."""
    indices, values = features
    margins = (values @ weights.take(indices, axis=0)).tolist()
    votes = [0] * num_classes
    min_margins = [np.inf] * num_classes
    for (i, j), margin in zip(
        combinations(range(num_classes), 2), margins, strict=True
    ):
        votes[i if margin >= 0 else j] += 1
        min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
            min_margins[j], -margin
        )
    best_class = max(range(num_classes), key=lambda idx: (votes[idx], min_margins[idx]))
    return best_class, min_margins[best_class]
