"""Mine collocations: phrases whose words co-occur far more often than their counts predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.llm.phrase_counts import count_phrases
from covermill.operators.joins import lookup_join
from covermill.operators.ordering import top_n_per_key
from covermill.workspace import stage

# With 38-digit decimal precision, the score is exact for counts below 10^16.
_SCORE_SQL = "(1000000 * cast(a AS decimal(19)) * a) div (cast(l AS decimal(19)) * r)"
# Histogram bins per unit of the score's natural log, giving fewer than 500 bins in total.
_GRADES = 32


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    **count_options: int,
) -> DataFrame:
    """Find each language's collocations in (lang, text) rows: lang, phrase, a, l, r, n and score.

    A candidate is a phrase of 2 to `max_words` words that occurs a >= `min_count` times among the
    n words of its language. Splitting it into left and right parts with counts l and r gives the
    score floor(1,000,000 a^2 / (l r)), which is one million if the parts only occur together.
    The lowest-scoring split is used, with ties going to the first. A candidate is dropped as nested
    if a longer candidate containing it has at least `nested_percent` percent of its count.

    `count_options` are passed to `count_phrases`, which defines words and pieces. A null text is
    treated as empty and a null lang as "und". Long texts are not truncated, duplicate rows are all
    counted, other columns are ignored and empty input returns no rows.
    """
    counts = stage(count_phrases(docs, max_words, min_count, **count_options))
    splits = (
        counts.where("words > 1")
        .selectExpr(
            "lang",
            "phrase",
            "words",
            "count AS a",
            "explode(sequence(1, words - 1)) AS k",
        )
        .withColumn("l_part", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("r_part", F.expr("substring_index(phrase, ' ', k - words)"))
    )
    # A subphrase is at least as frequent as its phrase, so it is always in `counts`, and a phrase's
    # most frequent extension is only one word longer.
    extension_counts = (
        splits.selectExpr("lang", "explode(array(l_part, r_part)) AS phrase", "a")
        .where("contains(phrase, ' ')")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    subphrase_counts = counts.where(F.col("words") < max_words)
    for side in ("l", "r"):
        side_counts = subphrase_counts.selectExpr("lang", "phrase", f"count AS {side}")
        splits = lookup_join(
            splits, side_counts, {"lang": "lang", f"{side}_part": "phrase"}, "inner"
        )
    min_score_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({_SCORE_SQL} AS score, k, l, r)) AS cut")
    )
    non_nested = lookup_join(
        min_score_splits, extension_counts, ["lang", "phrase"]
    ).where(f"longer IS NULL OR 100 * longer < {nested_percent} * a")
    word_totals = stage(counts.where("words = 0").selectExpr("lang", "count AS n"))
    return lookup_join(non_nested, word_totals, ["lang"], "inner").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(collocations: DataFrame, per_language: int = 2000) -> DataFrame:
    """Return the top-scoring `mine_collocations` rows per language, with a 1-based `rank`.

    Ties are broken by descending frequency, then by the phrase's byte order. A score histogram
    prunes nearly all rows first, so few are shuffled per language.
    """
    binned = stage(
        collocations.withColumn("grade", F.floor(_GRADES * F.log1p("score")))
    )
    language_window = Window.partitionBy("lang")
    rows_in_higher_bins = F.sum("count").over(
        language_window.orderBy(F.desc("grade"))
    ) - F.col("count")
    histogram = (
        binned.groupBy("lang", "grade")
        .count()
        .withColumn("better", rows_in_higher_bins)
    )
    top_bins = stage(histogram.where(F.col("better") < per_language))
    candidates = lookup_join(
        binned, top_bins, ["lang", "grade"], "left_semi"
    ).withColumn("standing", F.expr("struct(-score, -a, phrase)"))
    rank = F.row_number().over(language_window.orderBy("standing")).cast("long")
    top_phrases = top_n_per_key(candidates, ["lang"], "standing", per_language)
    return top_phrases.select(
        "lang", rank.alias("rank"), *collocations.drop("lang").columns
    )
