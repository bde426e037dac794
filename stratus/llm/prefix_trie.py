"""The trie of what conversations have in common from their first turn on.

Conversations are sorted by their turns, so those with a common beginning lie together.
Neighbours that share d turns are joined by an edge of depth d.  Taking the deepest edges first,
union-find merges neighbours to ever larger groups; each merge makes a node where
conversations part, and the nodes on the way up to it have one child each.

The order is cut into parts, each a forest of its own.  Nodes that reach over a border,
those no deeper than what the conversations beside it share, are open: every part adds what
it knows of them, and these few rows are merged across the borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import new_work_dir
from stratus.store import write_parquet

#: Bytes of a turn's digest in a path, and bytes of paths in one part.
_TURN, PART_BYTES = 16, 4 << 20
_CHUNK = 512
_NODE = ("prefix binary, parent_prefix binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_bytes long, ends_conv_id long")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path and sizes: the digests of all turns in order, and the UTF-8 bytes of their texts.

    ``turns`` has conv_id, turn, role and text.  Turns are in the order of ``turn``, null first;
    equal ones in that of their digests.  A null role or text is empty.  ``conversations`` names
    all conv_id, to add those without turns.  Rows without a conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    each = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("size")).alias("turn"))
    paths = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))
    if conversations is None:
        return paths
    return (conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left")
            .select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")))


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // _TURN
    return next(at for at in range(0, most, _TURN) if a[at:at + _TURN] != b[at:at + _TURN]) // _TURN


def _names(path: bytes, depth: int) -> list[bytes]:
    """A digest for each beginning of a path, up to ``depth`` turns."""
    state, names = hashlib.md5(usedforsecurity=False), []
    for at in range(depth + 1):
        names.append(state.digest())
        state.update(path[at * _TURN:(at + 1) * _TURN])
    return names


def build_forest(paths: list[bytes], sizes: list[list[int]], least: list[int], count: list[int],
                 before: int = -1, after: int = -1) -> Iterator[tuple]:
    """The nodes of one part, from its distinct paths in order, as rows of ``_NODE``.

    ``least`` and ``count`` describe the conversations of each path.  ``before`` and ``after`` are the turns
    shared with the neighbours outside, -1 without one.  Of an open node, which has a prefix,
    the figures add up over all parts: what it saves is bytes * (conversations - 1), and
    the 1 is taken, like its place among the children of its parent, where the node begins.
    """
    last = len(paths) - 1
    edges = [_shared(*pair) for pair in zip(paths, paths[1:])]
    up, depth = list(range(last + 1)), [len(path) // _TURN for path in paths]
    low, high = list(range(last + 1)), list(range(last + 1))
    least, count, ends = list(least), list(count), list(least)
    children = [0] * (last + 1)
    leaves = [int(shared < own) for shared, own in zip([*edges, after], depth)]
    saved = [0] * (last + 1)
    names = [_names(paths[0], before), _names(paths[-1], after)] if paths else []
    waiting: list[list[list]] = [[] for _ in paths]
    nodes: list[list] = []

    def find(row: int) -> int:
        while up[row] != row:
            up[row] = up[up[row]]
            row = up[row]
        return row

    def lift(group: int, to: int) -> None:
        """Finish the nodes of a group that are deeper than ``to``."""
        for at in range(depth[group], to, -1):
            begins = not (low[group] == 0 and at <= before)
            is_open = not begins or high[group] == last and at <= after
            named = names[int(begins)] if is_open else None
            saved[group] += (count[group] - begins) * (sizes[low[group]][at - 1] if at else 0)
            node = [named and named[at], named[at - 1] if named and at else None, least[group], at, None,
                    count[group], children[group], leaves[group], saved[group], ends[group]]
            nodes.append(node)
            for child in waiting[group]:
                if child[0] is None:
                    child[1], child[4] = (named[at], None) if named else (None, least[group])
            waiting[group], children[group], ends[group] = [node], int(begins), None
        depth[group] = min(depth[group], to)

    for edge in np.argsort(-np.array(edges, np.int64), kind="stable").tolist():
        one, other = find(edge), find(edge + 1)
        for group in (one, other):
            lift(group, edges[edge])
        if len(waiting[one]) < len(waiting[other]):
            waiting[one], waiting[other] = waiting[other], waiting[one]
        waiting[one] += waiting[other]
        waiting[other] = []
        up[other], high[one] = one, high[other]
        least[one] = min(least[one], least[other])
        ends[one] = ends[one] if ends[other] is None else ends[other]
        for figures in (count, children, leaves, saved):
            figures[one] += figures[other]
    if paths:
        lift(find(0), -1)
    return map(tuple, nodes)


def _forest(part: pa.Table) -> pa.Table:
    """The nodes of a part; rows without a count are its neighbours outside."""
    rows = sorted(zip(*(part[name].to_pylist() for name in ("path", "n", "sizes", "conv_id"))), key=lambda row: row[0])
    own = [row for row in rows if row[1] is not None]
    before = _shared(rows[0][0], own[0][0]) if rows[0][1] is None else -1
    after = _shared(rows[-1][0], own[-1][0]) if rows[-1][1] is None else -1
    paths, count, sizes, least = map(list, zip(*own))
    names, kinds = zip(*(column.split() for column in _NODE.split(", ")))
    columns = zip(*build_forest(paths, sizes, least, count, before, after))
    return pa.table([pa.array(column, pa.binary() if kind == "binary" else pa.int64()) for column, kind in zip(columns, kinds)], names)


def copies(members: DataFrame) -> DataFrame:
    """path, sizes, n and the least conv_id of all conversations with the same turns."""
    return members.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))


def prefix_trie(distinct: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """A row for each different beginning of the conversations, the empty one included.

    ``distinct`` is what ``copies`` returned.  A node has conv_id, the least of its n_convs conversations;
    depth in turns; parent_conv_id; its n_children; n_leaves, the childless nodes below it or itself;
    saved_bytes, what storing the texts of shared turns once spares in all of them; and ends_conv_id,
    the least conversation that has no further turn.  Without conversations there is no node.
    """
    folder = new_work_dir(distinct.sparkSession, "prefix_trie")
    distinct = write_parquet(distinct, f"{folder}/distinct")
    size = distinct.agg(F.sum(F.octet_length("path") + _TURN)).first()[0] or 0
    parts = write_parquet(distinct.repartitionByRange(size // part_bytes + 1, "path").withColumn("part", F.spark_partition_id()),
                          f"{folder}/parts")
    order = Window.orderBy("part")  # one row for each part
    borders = parts.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "part", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("paths")).select(
        "part", F.explode("paths").alias("path")).where("path is not null")
    nodes = write_parquet(parts.unionByName(borders, allowMissingColumns=True).groupBy("part").applyInArrow(_forest, _NODE),
                          f"{folder}/nodes")
    merged = write_parquet(
        nodes.where("prefix is not null").groupBy("prefix").agg(
            F.first("parent_prefix").alias("parent_prefix"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
            F.lit(None).cast("long").alias("parent_conv_id"),
            *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
            F.max("ends_conv_id").alias("ends_conv_id")), f"{folder}/merged")
    closed = nodes.where("prefix is null")
    beside = closed.where("parent_prefix is not null").unionByName(merged)
    parents = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent"))
    found = beside.join(parents, "parent_prefix", "left").withColumn("parent_conv_id", F.col("parent")).drop("parent")
    return closed.where("parent_prefix is null").unionByName(found).drop("prefix", "parent_prefix")


def digest_lists(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and ``sha256``: the digest of its values as text, ascending and joined by commas.

    Values are sorted and joined in ranges, however many a group has; only the joined
    texts are then read in order, some at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, values = batch[0].to_numpy(), batch[1].to_numpy()
            new = np.r_[True, groups[1:] != groups[:-1]][:len(groups)]
            new[::_CHUNK] = True
            starts = np.flatnonzero(new)
            texts = [",".join(map(str, values[a:b].tolist())) for a, b in zip(starts, [*starts[1:], len(values)])]
            yield pa.RecordBatch.from_arrays([pa.array(groups[starts]), pa.array(values[starts]), pa.array(texts, pa.string())],
                                             [group, "first", "values"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = state = None
        for batch in batches:
            done = []
            for key, text in zip(batch[group].to_pylist(), batch["values"].to_pylist()):
                if state is not None and key == now:
                    state.update(b"," + text.encode())
                    continue
                if state is not None:
                    done.append((now, state.hexdigest()))
                now, state = key, hashlib.sha256(text.encode())
            yield _digests(done)
        yield _digests([] if state is None else [(now, state.hexdigest())])

    def _digests(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key for key, _ in done], pa.int64()),
                                           pa.array([text for _, text in done], pa.string())], [group, "sha256"])

    joined = (rows.select(group, value).repartitionByRange(group, value).sortWithinPartitions(group, value)
              .mapInArrow(join, f"{group} long, first long, values string"))
    return (joined.repartition(group).sortWithinPartitions(group, "first")
            .select(group, "values").mapInArrow(digest, f"{group} long, sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with a digest of the conversations that end at each."""
    folder = new_work_dir(turns.sparkSession, "prefix_trie")
    members = write_parquet(conversation_paths(turns, conversations), f"{folder}/members")
    distinct = write_parquet(copies(members), f"{folder}/copies")
    ends = members.select("conv_id", "path").join(distinct.select("path", F.col("conv_id").alias("ends_conv_id")), "path")
    digests = digest_lists(ends, "ends_conv_id", "conv_id")
    return (prefix_trie(distinct).join(digests, "ends_conv_id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
