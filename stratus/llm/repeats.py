"""Passages that repeat across documents, by relative Lempel-Ziv factors.

A document is factored against all documents before it (those of smaller id): a factor is a
longest run of words whose every window of 13 words starts in one of them.  As
each window is looked up, those that lie across the boundary of two factors
are found too.  The words of all factors are duplicates; the earliest copy stays.

The reference is indexed in blocks.  A window belongs to the block of its anchor,
the least hash of its five-word phrases, so copies meet in one block, and
neighbouring windows, which mostly share an anchor, travel together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS, PHRASE_WORDS = 13, 5
BLOCK_BYTES = 8 << 20
_BASE = 0x9E3779B97F4A7C15
_HASH_BYTES = 5
_COLUMNS = ("anchor", "doc", "start", "count", "hashes", "known_doc", "known_start", "known_count")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive word hashes."""
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - size + 1 + k]
    return _mix(total)


def _windows(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The anchor and the hash of every window of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if len(words) < WINDOW_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    phrases, least = _runs_of(hashes, PHRASE_WORDS), None
    count = len(words) - WINDOW_WORDS + 1
    for k in range(WINDOW_WORDS - PHRASE_WORDS + 1):
        part = phrases[k:k + count]
        least = part if least is None else np.minimum(least, part)
    return least, _runs_of(hashes, WINDOW_WORDS)


def _spans(doc: np.ndarray, start: np.ndarray, key: np.ndarray | None = None):
    """Join neighbouring windows of a document, and of equal key, to runs:
    the place of each run's first window, and its number of windows."""
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)][:len(doc)]
    if key is not None and len(key):
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.r_[first, len(doc)])


def _later(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows also start in a document of smaller id; doc is ascending."""
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order[1:]] != key[order[:-1]]][:len(key)]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(key) else order
    later = np.zeros(len(key), bool)
    later[order] = doc[order] > doc[first]
    return later


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of text, which bounds what
    a task holds; one longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(int(start), int(end - start))


def _pack(batch: pa.RecordBatch, blocks: int) -> pa.RecordBatch:
    """A row per block with the windows of a batch.  What repeats an earlier
    document of the batch is known already and goes along as such; only the
    earliest copy still asks, so common passages stay few."""
    order = np.argsort(batch["doc_id"].to_numpy(zero_copy_only=False), kind="stable")
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)[order]
    parts = [_windows(batch["text"][int(row)].as_py()) for row in order]
    sizes = np.array([len(anchors) for anchors, _ in parts], np.int64)
    none = np.zeros(0, np.uint64)
    anchor = np.concatenate([none, *(a for a, _ in parts)])
    hashes = np.concatenate([none, *(h for _, h in parts)])
    del parts
    doc = np.repeat(ids, sizes)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint32)
    later = _later(hashes, doc)

    known, ask = np.flatnonzero(later), np.flatnonzero(~later)
    known_first, known_count = _spans(doc[known], start[known])
    known_first = known[known_first]
    first, count = _spans(doc[ask], start[ask], anchor[ask])
    row = np.argsort(anchor[ask][first] % np.uint64(blocks), kind="stable")
    by_window = np.argsort(np.repeat(anchor[ask][first] % np.uint64(blocks), count), kind="stable")
    short = hashes[ask][by_window].view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
    count, first = count[row], ask[first][row]
    block = (anchor[first] % np.uint64(blocks)).astype(np.int32)
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]][:len(block)])
    ends = np.r_[starts[1:], len(block)][:len(starts)]
    upto = np.r_[0, np.cumsum(count)]
    rows = {name: [] for name in ("block", *_COLUMNS)}
    for a, b in zip(starts, ends):
        rows["block"].append(int(block[a]))
        for name, values in (("anchor", anchor[first[a:b]]), ("doc", doc[first[a:b]]), ("start", start[first[a:b]]),
                             ("count", count[a:b].astype(np.uint32)), ("hashes", short[upto[a]:upto[b]])):
            rows[name].append(values.tobytes())
        for name in _COLUMNS[5:]:
            rows[name].append(b"")
    if len(known_first):
        rows["block"].append(int(ids[0]) % blocks)
        for name, values in (("known_doc", doc[known_first]), ("known_start", start[known_first]),
                             ("known_count", known_count.astype(np.uint32))):
            rows[name].append(values.tobytes())
        for name in _COLUMNS[:5]:
            rows[name].append(b"")
    types = [pa.int32(), *[pa.binary()] * len(_COLUMNS)]
    return pa.RecordBatch.from_arrays([pa.array(rows[n], t) for n, t in zip(rows, types)], list(rows))


def _look_up(block: pa.Table) -> pa.Table:
    """Compare all windows of a block; return the runs that repeat earlier documents."""
    def column(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(block[name].to_pylist()), kind)

    anchor, doc, start = column("anchor", np.uint64), column("doc", np.int64), column("start", np.uint32)
    count = column("count", np.uint32).astype(np.int64)
    short = column("hashes", np.uint8).reshape(-1, _HASH_BYTES)
    key = np.zeros((len(short), 8), np.uint8)
    key[:, :_HASH_BYTES] = short
    key = _mix(np.repeat(anchor, count) + key.view(np.uint64)[:, 0] * np.uint64(_BASE))
    inner = np.arange(len(key)) - np.repeat(np.cumsum(count) - count, count)
    doc, start = np.repeat(doc, count), np.repeat(start, count).astype(np.int64) + inner
    order = np.lexsort((start, doc))
    key, doc, start = key[order], doc[order], start[order]
    later = _later(key, doc)
    doc, start = doc[later], start[later]
    first, size = _spans(doc, start)
    return pa.table({
        "doc_id": np.r_[doc[first], column("known_doc", np.int64)],
        "start": np.r_[start[first], column("known_start", np.uint32).astype(np.int64)],
        "count": np.r_[size, column("known_count", np.uint32).astype(np.int64)]})


def repeated_windows(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, start and count: runs of windows, numbered by their first word,
    that also start in a document of smaller id.

    The number of blocks follows the size of the texts, so that a block of
    ``block_bytes`` of text fits a task.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack(part, blocks) for batch in batches for part in _parts(batch))

    packed = texts.mapInArrow(work, "block int, " + ", ".join(f"{name} binary" for name in _COLUMNS))
    # Blocks are dealt to tasks in turn; by hash, some tasks would get several of them and others none.
    tasks = min(blocks, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = packed.withColumn("task", (F.col("block") % tasks).cast("int")).repartitionById(tasks, "task")
    return dealt.groupBy("task", "block").applyInArrow(_look_up, "doc_id long, start long, count long")


def _cut(text: str | None, starts: list[int], counts: list[int]) -> tuple[int, int, str]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    covered = np.zeros(len(words) + 1, np.int32)
    if starts:
        np.add.at(covered, starts, 1)
        np.add.at(covered, np.add(starts, counts) + WINDOW_WORDS - 1, -1)
        kept = [word for word, gone in zip(words, np.cumsum(covered)) if not gone]
    else:
        kept = words
    return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")


def remove_repeats(documents: DataFrame, digest: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text of every document, or its
    SHA-256 as ``kept_sha256`` if ``digest``.

    Words lie between ASCII white space and are joined by one space.  A null text
    has none.  doc_id must be unique; repeated rows keep the same words each.
    Rows with a null doc_id are returned whole and are no reference.
    """
    runs = repeated_windows(documents).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    name = "kept_sha256" if digest else "text"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_cut(text.as_py(), starts.as_py() or [], counts.as_py() or [])
                     for text, starts, counts in zip(batch["text"], batch["starts"], batch["counts"])]
            kept = [hashlib.sha256(text.encode()).hexdigest() if digest else text for _, _, text in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array([n for _, n, _ in found], pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", name])

    # Hashing the runs spares a sort of all texts.
    joined = documents.select("doc_id", "text").join(runs.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(work, f"doc_id long, n_words long, n_removed long, {name} string")
