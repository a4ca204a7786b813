"""Document cleaning steps and the end-to-end job that turns raw documents into training data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.errors import MissingInputError
from covermill.llm.frames import enrich_from_lookup, text_or_empty
from covermill.llm.language import LanguageModel
from covermill.llm.line_dedup import remove_shared_lines
from covermill.llm.mixing import sample_mixture, build_mixture_report, plan_mixture
from covermill.llm.near_dedup import drop_near_duplicates
from covermill.llm.packing import assemble_sequences, pack_pieces
from covermill.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TARGET_MIX,
    VOCABULARY_FILE,
    train_quality_classifier,
)
from covermill.llm.tables import read_corpus
from covermill.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from covermill.plans.reporting import publish_summary
from covermill.sources.stored import write_table
from covermill.workspace import stage


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    language_model: LanguageModel | None = None,
    target_mix: Mapping[str, float] = TARGET_MIX,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eod_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Clean and sample the documents in `data_dir`, then write them and their packed `sequences`.

    The target mix is measured in the tokenizer's tokens, and the achieved mix is published as
    `mixture`. Pass a fitted `language_model` if the documents are unlabelled. Returns the sequences.
    """
    raw_docs = read_corpus(spark, data_dir, "documents")
    docs = stage(
        deduplicate_document_lines(
            stage(filter_known_languages(raw_docs, language_model))
        )
    )
    docs = stage(drop_near_duplicates(drop_near_duplicate_stubs(docs, raw_docs)))
    vocab_path = tokenizer_path or resolve_tokenizer_path(VOCABULARY_FILE)
    chunks_df = stage(
        tokenize_and_chunk(docs, vocab_path, sequence_tokens, eod_token_id)
    )
    token_counts_df = chunks_df.selectExpr("doc_id", "length AS tokens")
    classifier = train_quality_classifier(docs, data_dir)
    plan_df = stage(
        plan_mixture(
            docs, classifier, target_mix, max_rate=1, token_counts=token_counts_df
        )
    )
    write_table(sample_mixture(docs, plan_df), f"{output_dir}/documents")
    publish_summary(build_mixture_report(plan_df), f"{output_dir}/mixture")
    packed_df = pack_pieces(sample_mixture(chunks_df, plan_df), sequence_tokens)
    return write_table(assemble_sequences(packed_df), f"{output_dir}/sequences")


def filter_known_languages(
    docs: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Keep documents whose language `model` recognises. By default, fit a model on their `lang`.

    A model with no languages would reject every document, so in that case `MissingInputError` is
    raised if any document contains a letter.
    """
    model = model or LanguageModel.fit(docs)
    if not model.families and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise MissingInputError(
            "No document has a language to learn from; give a fitted model"
        )
    return model.keep_recognised(docs)


def deduplicate_document_lines(docs: DataFrame) -> DataFrame:
    """Apply `remove_shared_lines`, keeping the input columns and updating `n_chars` if present."""
    deduped_df = remove_shared_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
        )
    )
    doc_struct = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc_struct = doc_struct.withField(
            "n_chars", F.expr("if(n_dropped > 0, length(text), doc.n_chars)")
        )
    return deduped_df.select(doc_struct.alias("doc")).select("doc.*")


def drop_near_duplicate_stubs(
    docs: DataFrame,
    raw_docs: DataFrame,
    min_removed_fraction: float = 0.8,
    stub_bytes: int = 400,
) -> DataFrame:
    """Drop the stubs that remain of near-duplicate documents after line deduplication.

    A stub is no longer similar to its source, so it is detected by size: at least
    `min_removed_fraction` of its text in `raw_docs` was removed and fewer than `stub_bytes` bytes
    remain. Rows with a null doc_id or no match in `raw_docs` are kept. If a doc_id matches several
    raw documents, the shortest is used.
    """
    text_bytes = F.octet_length(text_or_empty())
    short_docs = (
        docs.select("doc_id", text_bytes.alias("size"))
        .where(F.col("size") < stub_bytes)
        .distinct()
    )
    sizes_df = raw_docs.select("doc_id", text_bytes.alias("before")).join(
        stage(short_docs), "doc_id"
    )
    stubs_df = sizes_df.groupBy("doc_id", "size").agg(F.min("before").alias("before"))
    stubs_df = stubs_df.where(
        f"size < before AND before - size >= {min_removed_fraction} * before"
    )
    flagged_df = enrich_from_lookup(
        docs.select("doc_id", text_bytes.alias("size"), F.struct("*").alias("doc")),
        stage(stubs_df.drop("before")),
        {"doc_id": F.col("doc_id"), "size": F.col("size")},
        lambda stub: {"is_stub": stub.isNotNull()},
    )
    return flagged_df.where("NOT is_stub").select("doc.*")
