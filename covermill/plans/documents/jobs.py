"""Jobs that ingest signature and policy document exports and run the daily compliance check."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.conditions import holds
from covermill.operators.documents import (
    IS_COMPLETED,
    DocumentRules,
    check_documents_with_counts,
    build_policy_records,
)
from covermill.operators.joins import add_exists_flag
from covermill.schemas import POLICY_DOCUMENTS, SIGNATURES
from covermill.sources.delimited import read_delimited
from covermill.sources.stored import StoredTable, write_table, write_table_and_report
from covermill.sources.tables import read_table
from covermill.workspace import stage

# Maps column names to the signature service's CSV headers, where they differ.
SIGNATURE_HEADINGS = {
    "recipient_email": "Adresse e-mail du destinataire",
    "etat": "État",
}


def load_signatures(
    spark: SparkSession,
    source: str,
    output: str,
    headings: Mapping[str, str] = SIGNATURE_HEADINGS,
) -> DataFrame:
    """Merge a CSV export into the signatures table and publish the signers' email addresses.

    Identical rows are deduplicated and counted in `copies`. Where exports overlap, the highest
    count is kept, so reloading an export is idempotent. `completed` reflects the row's own status;
    `address_signed` is true if any completed row has exactly the same email address.
    """
    csv_schema = {
        headings.get(name, name): data_type for name, data_type in SIGNATURES.items()
    }
    export = read_delimited(spark, source, csv_schema).toDF(*SIGNATURES)
    deduplicated = export.groupBy(*SIGNATURES).agg(F.count("*").alias("copies"))
    table = StoredTable(spark, f"{output}/signatures")
    if table.exists():
        combined = deduplicated.union(table.read().select(deduplicated.columns))
        deduplicated = combined.groupBy(*SIGNATURES).agg(
            F.max("copies").alias("copies")
        )
    signatures = stage(deduplicated.withColumn("completed", holds(IS_COMPLETED)))
    join_keys = ["recipient_email"]
    signers = signatures.where("completed").select(join_keys).dropna().distinct()
    signed_addresses = write_table(signers, f"{output}/signed_addresses")
    return table.replace(
        add_exists_flag(signatures, signed_addresses, join_keys, "address_signed")
    ).read()


def load_policy_documents(
    spark: SparkSession, source: str, output: str, sep: str = ","
) -> DataFrame:
    """Publish the back office's CSV export of documents as a typed table.

    The export has multiline comment fields, and even a single file is read in parallel.
    """
    documents = read_delimited(spark, source, POLICY_DOCUMENTS, sep)
    return write_table(documents, f"{output}/policy_documents")


def read_policy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of `build_policy_records` for all bound policies in `data_dir`."""
    return build_policy_records(
        read_table(spark, data_dir, "submissions"),
        read_table(spark, data_dir, "bound_policies"),
        read_table(spark, data_dir, "signatures"),
    )


def check_documents(
    spark: SparkSession,
    data_dir: str,
    output: str,
    check_date: date,
    rules: DocumentRules = DocumentRules(),
) -> DataFrame:
    """Publish every document of a bound policy with its compliance status, dates and comments."""
    documents = read_table(spark, data_dir, "policy_documents").drop(
        "is_mandatory", "is_validated"
    )
    compliance = check_documents_with_counts(
        documents, read_policy_files(spark, data_dir), check_date, rules
    )
    return write_table_and_report(compliance, output, "document_compliance")
