"""From raw documents to the layout of training sequences, with the operators of `covermill.llm`.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the folder of the corpus tables. All but
the last return documents with the columns that they were given.

Each stage treats nulls, repeated rows and empty tables as its operator's docstring says. Other
columns pass through untouched, whatever their names.

`covermill.llm.jobs.build_training_set` takes the same steps and publishes the token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermill.llm.jobs import (
    drop_near_duplicate_stubs,
    filter_known_languages,
    deduplicate_document_lines,
)
from covermill.llm.mixing import sample_mixture, plan_mixture
from covermill.llm.near_dedup import drop_near_duplicates
from covermill.llm.queries import (
    TARGET_MIX,
    train_quality_classifier,
    build_sequence_layout,
)
from covermill.llm.tables import read_corpus
from covermill.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop texts that are ambiguous or have no letters.

    Unlabelled documents can be kept, but an input whose texts are all unlabelled raises an error.
    """
    return filter_known_languages(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and update `n_chars`.

    No document is dropped, even if all of its lines are removed.
    """
    return deduplicate_document_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster. Empty texts form one cluster.

    Also drops near duplicates that the previous stage reduced to stubs.
    """
    return drop_near_duplicates(
        drop_near_duplicate_stubs(docs, read_corpus(spark, sf_dir, "documents"))
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target mix. Upsampling is disabled, as it would reintroduce duplicates."""
    plan = plan_mixture(
        docs, train_quality_classifier(docs, sf_dir), TARGET_MIX, max_rate=1
    )
    return sample_mixture(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
