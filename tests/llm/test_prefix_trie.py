"""Tests comparing the conversation trie with a dict-based reference. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from covermill.llm.prefix_trie import PrefixTrie, number_turns
from covermill.llm.queries import conversation_prefixes
from covermill.llm.tables import read_corpus
from covermill.operators.reshape import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same, data_folder

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def conversations(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return create_literal_df(spark, rows, schema).repartition(3)


def reference_paths(rows):
    sortable_turns = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    paths = defaultdict(tuple)
    for conv_id, _, _, role, text in sorted(sortable_turns):
        paths[conv_id] += ((role, text),)
    return dict(paths)


def reference_trie(paths):
    conv_ids_by_node = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            conv_ids_by_node[path[:depth]].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    node_rows = []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, parent = conv_ids_by_node[node], node[:-1]
        leaf_counts[node] += not child_counts[node]
        if node:
            saved_tokens[node] += (len(conv_ids) - 1) * len(
                re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])
            )
            child_counts[parent] += 1
            leaf_counts[parent] += leaf_counts[node]
            saved_tokens[parent] += saved_tokens[node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if len(paths[conv_id]) == len(node)
        )
        stats = len(conv_ids), child_counts[node], leaf_counts[node], saved_tokens[node]
        parent_conv_id = conv_ids_by_node[parent][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        node_rows.append((conv_ids[0], len(node), parent_conv_id, *stats, digest))
    return node_rows


@pytest.fixture(scope="module")
def rows():
    """Return turns covering heavy branching, many duplicates, long shared prefixes and edge cases."""
    rng = random.Random(2)
    texts = ["hi", "hi", "two words", "a b\tc\n", "", None]
    branching = [
        (conv_id, turn, rng.choice(["user"] * 5 + ["", None]), rng.choice(texts))
        for conv_id in range(-5, 200)
        for turn in range(rng.randint(1, 7))
    ]
    duplicates = [
        (conv_id, turn, "user", "hi")
        for conv_id in range(900, 1100)
        for turn in range(3)
    ]
    shared_prefix = [
        (300 + n, turn, "user", f"t {turn}")
        for n in range(3)
        for turn in range(30 + n // 2)
    ]
    edge_cases = [
        (7, None, "z", "late"),
        (7, None, "a", "early"),
        (8, 1, "user", "tied"),
        *branching[:9],
    ]
    edge_cases += [
        (None, 0, "user", "lost"),
        (400, 0, "us", "erhi"),
        (401, 0, "user", "long " * 200_000),
    ]
    return branching + duplicates + shared_prefix + edge_cases


@pytest.mark.parametrize(
    "layout", [{}, {"shard_rows": 9, "band_turns": 3}, {"band_turns": 1}]
)
def test_trie_is_independent_of_shard_and_band_size(spark, rows, layout):
    turns_df = with_conflicting_columns(
        conversations(spark, rows), "depth", "path", "count", "band"
    )
    nodes_df = PrefixTrie.build(turns_df, **layout).fingerprinted()
    assert_same(nodes_df.select(*COLUMNS), reference_trie(reference_paths(rows)))
    parents_df = nodes_df.selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    assert nodes_df.join(parents_df, parents_df.columns, "left_anti").count() == 1


def test_empty_conversations_end_at_root(spark):
    rows = [(2, 0, "user", "hi")]
    conv_ids_df = create_literal_df(
        spark, [(10,), (9,), (2,), (9,), (None,)], "conv_id long"
    )
    trie = PrefixTrie.from_turns(number_turns(conversations(spark, rows)), conv_ids_df)
    expected = reference_trie({**reference_paths(rows), 9: (), 10: ()})
    assert_same(trie.fingerprinted().select(*COLUMNS), expected)


def test_empty_input_has_no_nodes(spark):
    assert PrefixTrie.build(conversations(spark, [])).fingerprinted().isEmpty()


def test_splits_large_duplicate_groups_and_long_conversations(spark):
    duplicates_df = spark.range(1, 20_001).selectExpr(
        "id", "0", "'user'", "'same words'"
    )
    long_conv_df = spark.range(20_000).selectExpr(
        "0", "NULL", "'user'", "string(id % 2)"
    )
    trie = PrefixTrie.build(
        duplicates_df.union(long_conv_df).toDF("conv_id", "turn", "role", "text")
    )
    assert trie.endings.agg(F.max(F.size("ends"))).first()[0] < 8000
    nodes_df = trie.fingerprinted().select(*COLUMNS)
    assert nodes_df.count() == 20_002
    digest = hashlib.sha256(",".join(map(str, range(1, 20_001))).encode()).hexdigest()
    assert nodes_df.where("conv_id = 1").collect() == [
        (1, 1, 0, 20_000, 0, 1, 39_998, digest)
    ]
    assert nodes_df.where("depth = 0").first()[3:7] == (20_001, 2, 2, 39_998)


def test_sample_corpus_matches_reference_trie(spark):
    rows = read_corpus(spark, data_folder("sf0.01"), "conversations").collect()
    nodes_df = conversation_prefixes(spark, data_folder("sf0.01"))
    assert_same(nodes_df.select(*COLUMNS), reference_trie(reference_paths(rows)))
