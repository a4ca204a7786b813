"""Queries that run each operator on a full table in a corpus folder, with production settings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.llm.collocations import mine_collocations, top_collocations
from covermill.llm.domains import DomainClassifier
from covermill.llm.embedding_dedup import find_embedding_duplicates
from covermill.llm.language import LanguageModel
from covermill.llm.licenses import summarize_licenses
from covermill.llm.line_dedup import remove_shared_lines
from covermill.llm.mixing import plan_mixture
from covermill.llm.near_dedup import cluster_near_duplicates
from covermill.llm.packing import pack_pieces
from covermill.llm.permutation_index import PermutationIndex
from covermill.llm.prefix_trie import PrefixTrie
from covermill.llm.span_dedup import remove_repeated_spans
from covermill.llm.tables import read_corpus
from covermill.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from covermill.llm.warc import read_warc, write_warc
from covermill.workspace import new_scratch_folder

SEQUENCE_TOKENS = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Keep some low-quality and toxic text so a model can recognise it, but far less than on the web.
TARGET_MIX = {"clean": 0.92, "low_quality": 0.05, "toxic": 0.03}


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed training sequence."""
    return build_sequence_layout(read_corpus(spark, data_dir, "documents"))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for the target mix."""
    docs = read_corpus(spark, data_dir, "documents")
    return plan_mixture(docs, train_quality_classifier(docs, data_dir), TARGET_MIX)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of `query_stride`."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % query_stride == 0)
    return PermutationIndex.build(embeddings).search(queries, k=10)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine >= 0.9), connected component and keep flag."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report how much was removed."""
    return remove_repeated_spans(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in an earlier document.

    Returns each document's total and dropped line counts and a digest of the remaining text.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return remove_shared_lines(docs).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, captured_at: datetime = datetime(1970, 1, 1)
) -> DataFrame:
    """Write all pages as WARC to the shared scratch folder and read back the record metadata."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir, captured_at)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 = 2 AS held_out"
    )
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions and the labels of all matching templates."""
    return summarize_licenses(read_corpus(spark, data_dir, "documents"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix trie node with a digest of the conv_ids that end there."""
    return PrefixTrie.build(
        read_corpus(spark, data_dir, "conversations")
    ).fingerprinted()


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated two- or three-word phrases per language."""
    return top_collocations(
        mine_collocations(read_corpus(spark, data_dir, "documents"))
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with their checksum."""
    tokenizer_path = resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> DomainClassifier:
    """Train a classifier for the `TARGET_MIX` domains using the `labels` table in `data_dir`."""
    domain_expr = """
        CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality'
             WHEN toxic = 0 AND quality = 1 THEN 'clean' END AS domain
    """
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return DomainClassifier.fit(docs, labels.selectExpr("doc_id", domain_expr))
