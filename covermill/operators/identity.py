"""Identity resolution: cluster quotes that are transitively linked by shared identifiers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.operators.components import connected_components
from covermill.operators.joins import add_group_aggregates, lookup_join
from covermill.workspace import stage


def assign_identity_clusters(quotes: DataFrame) -> DataFrame:
    """Return each quote's cluster ID (lowest job number), cluster size and cluster bound flag.

    `quotes` is the output of `link_prospects`. Quotes are linked if they belong to the same
    prospect, or are named and share an account, licence plate or email address. Anonymous visitors'
    identifiers are ignored because shared placeholders would merge unrelated people. Nodes sharing
    an identifier are linked to the lowest node rather than pairwise, keeping the edge count linear.
    """
    identifiers = F.array(
        F.col("account_id").cast("string"),
        _normalize_text("vh_license_plate"),
        _normalize_text("ph_email"),
    )
    is_named = ~F.lower("ph_first_name").contains("anonymous")
    # Each prospect is one graph node, identified by its lowest job number.
    quote_nodes = stage(
        add_group_aggregates(
            quotes, ["prospect_id"], F.min("job_number").alias("node")
        ).select(
            "job_number",
            "node",
            "bound",
            F.when(is_named, identifiers).alias("identifiers"),
        )
    )
    node_identifiers = quote_nodes.select(
        "node", F.posexplode("identifiers").alias("kind", "value")
    )
    node_identifiers = node_identifiers.where("value != ''")
    node_ranges = node_identifiers.groupBy("kind", "value").agg(
        F.min("node").alias("root"), F.max("node").alias("highest")
    )
    edges = lookup_join(
        node_identifiers,
        node_ranges.where("root < highest"),
        ["kind", "value"],
        "inner",
    )
    components = connected_components(edges.select("node", "root"), quote_nodes.count())
    clustered_df = lookup_join(quote_nodes, components, ["node"])
    return add_group_aggregates(
        clustered_df.withColumn("cluster_id", F.coalesce("root", "node")),
        ["cluster_id"],
        F.count("*").alias("cluster_quotes"),
        F.bool_or("bound").alias("cluster_bound"),
    ).select("job_number", "cluster_id", "cluster_quotes", "cluster_bound")


def _normalize_text(col_name: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(col_name), ascii_uppercase, ascii_lowercase)
