"""The chat turns of these tests are made up."""

import hashlib

import pytest

from stratus.llm.prefix_trie import conversation_paths, copies, digest_lists, prefix_trie, trie_report

TURNS = "conv_id long, turn long, role string, text string, path string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Every beginning of every conversation, looked up one by one."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [other for other in members if other[:len(path)] == path]
        children = [other for other in below if len(other) == len(path) + 1]
        leaves = [leaf for leaf in below if not any(len(o) == len(leaf) + 1 and o[:len(leaf)] == leaf for o in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, rows))


@pytest.fixture()
def conversations(rng):
    told = {0: [], 1: [("user", "a")] * 40, 2: [("user", "a")] * 41, 3: [("user", "a")] * 20 + [("user", "b")]}
    for conv in rng.sample(range(-40, 900), 150):
        told[conv] = [(rng.choice(["user", "é"]), rng.choice(["a", "b", "", "ü𝒳"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
    for conv in range(1000, 1060):  # a large group of copies
        told[conv] = [("user", "a"), ("é", "b")]
    return told


def table(spark, told):
    rows = [(conv, turn or None, role or None, text or None, "x") for conv, turns in told.items() for turn, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(conv,) for conv in told], "conv_id long")
    return spark.createDataFrame(rows, TURNS).repartition(3), ids


def test_nodes_equal_a_plain_search(spark, conversations):
    found = trie_report(*table(spark, conversations))
    assert found.columns == COLUMNS
    assert sorted(str(tuple(r)) for r in found.collect()) == plain_trie(conversations)


@pytest.mark.parametrize("part_bytes", [40, 700, 5000])
def test_parts_merge_across_borders(spark, conversations, part_bytes):
    distinct = copies(conversation_paths(*table(spark, conversations)))
    plain = [row[:row.rindex(",")] for row in plain_trie(conversations)]
    found = prefix_trie(distinct, part_bytes).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    assert sorted(str(tuple(r))[:-1] for r in found.collect()) == plain


def test_lists_longer_than_a_chunk(spark):
    rows = spark.range(5000).selectExpr("id % 3 * (id % 2) as kind", "id - 2500 as id").repartition(5)
    lists = {}
    for r in rows.collect():
        lists.setdefault(r.kind, []).append(r.id)
    assert {r.kind: r.sha256 for r in digest_lists(rows, "kind", "id").collect()} == {
        kind: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for kind, ids in lists.items()}


def test_odd_tables(spark):
    turns = spark.createDataFrame([(None, 1, "user", "no conversation", ""), (7, 1, "user", "a", ""), (7, 1, "user", "a", "")], TURNS)
    assert sorted(map(tuple, trie_report(turns).select("conv_id", "depth", "n_children").collect())) == [(7, 0, 1), (7, 1, 1), (7, 2, 0)]
    assert trie_report(turns.limit(0)).count() == 0
    assert [r.n_convs for r in trie_report(turns.limit(0), spark.range(5).toDF("conv_id")).collect()] == [5]
