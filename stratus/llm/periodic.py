"""Stretches of a text that repeat with a period, such as loops of generated text.

The words of a text are sorted by suffix.  Neighbours in that order that share exactly d
words are the border of two groups; if a suffix of one group starts d words before or after
one of the other, the text repeats itself there with period d, for the last time in its run.
Only the smaller group is searched, by looking up places in the order.  Each such square is
then moved left as far as it goes, which gives the whole run.  No suffix tree is built.

Texts are sorted together, many in one array, with prefix doubling: ranks by the first
1, 2, 4, ... words.  A text where no ``LEAST_SHARED`` words occur twice has no run that
is long enough, so only few texts go on from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: What the two copies in a run of 24 words and 3 periods share at least: 24 - 8 words, or 2 of over 8.
LEAST_SHARED = 16
BATCH_BYTES = 4 << 20


def _rank(key: np.ndarray) -> np.ndarray:
    """Dense ranks of values, equal for equal ones."""
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]][:len(key)])
    return ranks


def _double(ranks: np.ndarray, step: int, ends: np.ndarray) -> np.ndarray:
    """Ranks by twice as many words: those of each place and of the one ``step`` later.
    Texts end at ``ends``, which sorts first, so suffixes of different length differ."""
    later = np.arange(len(ranks)) + step
    inside = later < ends
    second = np.zeros(len(ranks), np.int64)
    second[inside] = ranks[later[inside]] + 1
    return _rank(ranks * (len(ranks) + 1) + second)


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, first: np.ndarray, ends: np.ndarray,
            backwards: bool = False) -> np.ndarray:
    """How many words are equal from places a and b on, or before them if ``backwards``.
    ``levels`` holds the ranks by 1, 2, 4, ... words; ``first`` and ``ends`` bound the texts."""
    size = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        if backwards:
            x, y = a - size - step, b - size - step
            fits = np.minimum(x, y) >= first
        else:
            x, y = a + size, b + size
            fits = np.maximum(x, y) + step <= ends
        some = np.flatnonzero(fits)
        size[some[levels[level][x[some]] == levels[level][y[some]]]] += step
    return size


def _borders(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours: where the groups to its left and right end.
    Of equal borders, the left group goes past those before, the right one ends at the next."""
    values = shared.tolist()
    left, right, open_ = [0] * len(values), [len(values)] * len(values), [0]
    for at in range(1, len(values)):
        value = values[at]
        while len(open_) > 1 and values[open_[-1]] >= value:
            right[open_.pop()] = at
        left[at] = open_[-1]
        open_.append(at)
    return np.array(left), np.array(right)


def _squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares whose period can't move one word on."""
    left, right = _borders(shared)
    at = np.flatnonzero(shared > 0)
    smaller_left = at - left[at] <= right[at] - at
    start = np.where(smaller_left, left[at], at)
    size = np.where(smaller_left, at - left[at], right[at] - at)
    other = np.where(smaller_left, at, left[at])
    other_end = np.where(smaller_left, right[at], at)
    found_start, found_period = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rounds = np.cumsum(size) // (1 << 20)
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(rounds)) + 1):
        each = np.repeat(some, size[some])
        inner = np.arange(len(each)) - np.repeat(np.cumsum(size[some]) - size[some], size[some])
        suffix, period = order[start[each] + inner], shared[at[each]]
        for one, moved in ((suffix, suffix + period), (suffix - period, suffix - period)):
            there = np.flatnonzero((moved >= 0) & (moved < len(order)))
            rank = place[moved[there]]
            hit = there[(rank >= other[each[there]]) & (rank < other_end[each[there]])]
            found_start.append(one[hit])
            found_period.append(period[hit])
    return np.concatenate(found_start), np.concatenate(found_period)


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """start, length and period of all runs of each text, by start and then period.

    A run is a stretch of ``LEAST_WORDS`` or more words and at least ``LEAST_PERIODS`` times its smallest
    period that its neighbouring words don't continue.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(words) for words in texts], np.int64)
    if not sizes.sum():
        return found
    owner = np.repeat(np.arange(len(texts)), sizes)
    words = pd.factorize(np.array([word for words in texts for word in words], object))[0].astype(np.int64)
    levels = [_rank(owner * (words.max() + 1) + words)]
    ends = np.repeat(np.cumsum(sizes), sizes)
    for level in range(LEAST_SHARED.bit_length() - 1):
        levels.append(_double(levels[-1], 1 << level, ends))
    # Only texts in which as many words occur twice go on.
    repeated = np.bincount(levels[-1])[levels[-1]] > 1
    chosen = np.zeros(len(texts), bool)
    chosen[owner[repeated]] = True
    some = chosen[owner]
    if not some.any():
        return found
    levels = [ranks[some] for ranks in levels]
    levels[-1] = _rank(levels[-1])
    owner, sizes = owner[some], sizes * chosen
    ends = np.cumsum(sizes)[owner]
    first = ends - sizes[owner]
    while levels[-1].max() + 1 < len(owner):
        levels.append(_double(levels[-1], 1 << len(levels) - 1, ends))
    place = levels[-1]
    order = np.argsort(place)
    shared = np.zeros(len(order), np.int64)
    a, b = order[:-1], order[1:]
    same = np.flatnonzero(owner[a] == owner[b])
    shared[1:][same] = _common(levels, a[same], b[same], first[a[same]], ends[a[same]])
    start, period = _squares(order, place, shared)
    start, end = start - _common(levels, start, start + period, first[start], ends[start], backwards=True), start + 2 * period
    length = end - start
    long = np.flatnonzero(length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
    # A multiple of a period gives the same stretch; the smallest comes first.
    rows = sorted(zip(owner[start[long]].tolist(), (start - first[start])[long].tolist(), length[long].tolist(), period[long].tolist()))
    before = None
    for text, at, size, own in rows:
        if before != (text, at, size):
            found[text].append((at, size, own))
        before = text, at, size
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats: only its first period stays."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(word for word, gone in zip(words, np.cumsum(change)) if not gone)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """doc_id, ``runs``, an array of start, length and period counted in words, and the text
    without their repetitions, of every row.

    Words lie between ASCII white space and are joined by one space.  A null text is empty.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            parts = np.cumsum(sizes) // BATCH_BYTES
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(parts)) + 1):
                texts = [(batch["text"][int(row)].as_py() or "").encode("utf-8", "surrogatepass").split() for row in rows]
                runs = find_runs(texts)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].cast(pa.int64()).take(pa.array(rows)),
                    pa.array([[dict(zip(("start", "length", "period"), one)) for one in own] for own in runs], pa.list_(run)),
                    pa.array([collapse(*own).decode("utf-8", "surrogatepass") for own in zip(texts, runs)], pa.string())],
                    ["doc_id", "runs", "text"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, the one with the most periods, and digests of
    all runs and of the collapsed text."""
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs(documents).withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
                    (-F.col("most.period")).alias("period"),
                    F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
