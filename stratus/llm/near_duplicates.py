"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's shingles.  To find all fingerprints that differ in few bits, each is cut
into three segments.  Two that differ in up to four bits differ in at most one
bit in one of the first two segments, or are equal in the third.  So a
fingerprint is filed under its own segments and under those with one bit
cleared; what meets under one key is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.session import new_work_dir
from stratus.store import write_parquet

SHINGLE_WORDS, MOST_BITS, SEED = 4, 4, 42
#: First bit, width and searched radius of each segment.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))
_AT_ONCE = 1 << 16
_SMALL = 32


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no words.

    A-Z are lowered; words lie between ASCII white space; a shorter text is one
    shingle.  A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)]
    count = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _AT_ONCE):
        part = hashes[at:at + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint, a signed 64-bit number, of every document."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py(), size) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), found], ["doc_id", "fingerprint"])
    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, fingerprint long")


def _meeting_places(prints: DataFrame) -> DataFrame:
    """File each distinct fingerprint under the segments that a near one shares.

    Of two segments that differ in one bit, one has it set: that one looks for
    the other, so clearing bits is enough.
    """
    places = []
    for number, (first, width, radius) in enumerate(SEGMENTS):
        segment = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)
        own = segment.bitwiseOR(F.lit(number << 32))
        places.append(own)
        places += [F.when(F.getbit("fingerprint", F.lit(first + bit)) == 1, own - (1 << bit))
                   for bit in range(width if radius else 0)]
    return prints.select("fingerprint", "doc_id", F.explode(F.array_compact(F.array(*places))).alias("place"))


def _near(place: np.ndarray, prints: np.ndarray, ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of each place; places are sorted.

    In a small place all pairs are compared.  In a larger one each fingerprint
    that is reached looks among those not reached yet: the links then form a tree,
    fewer than there are members, however many pairs are near.
    """
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    sizes = np.diff(np.r_[starts, len(place)])
    left, right = [], []
    small = np.repeat((sizes > 1) & (sizes <= _SMALL), sizes)
    at, fp, doc = place[small], prints[small], ids[small]
    for step in range(1, _SMALL):
        same = at[step:] == at[:-step]
        if not same.any():
            break
        near = np.flatnonzero(same & (np.bitwise_count(fp[step:] ^ fp[:-step]) <= bits))
        left.append(doc[near])
        right.append(doc[near + step])
    for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
        fp, doc = prints[start:start + size], ids[start:start + size]
        rest, reached = np.arange(size), []
        while len(rest):
            if not reached:
                reached.append(rest[0])
                rest = rest[1:]
            one = reached.pop()
            near = np.bitwise_count(fp[rest] ^ fp[one]) <= bits
            if near.any():
                right.append(doc[rest[near]])
                left.append(np.full(int(near.sum()), doc[one]))
                reached.extend(rest[near])
                rest = rest[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def link_fingerprints(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links a, b between the doc_id of fingerprints up to ``bits`` apart.

    ``prints`` has each fingerprint once.  Not all pairs are returned, but all
    that are near are connected.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"the segments find up to {MOST_BITS} differing bits")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        def links(columns):
            a, b = _near(columns[0], columns[1].view(np.uint64), columns[2], bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        for batch in batches:
            rest = [np.concatenate([old, batch[name].to_numpy()])
                    for old, name in zip(rest, ("place", "fingerprint", "doc_id"))]
            end = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
            if end:  # the last place may go on in the next batch
                yield links([column[:end] for column in rest])
                rest = [column[end:] for column in rest]
        yield links(rest)

    return (_meeting_places(prints).repartition("place").sortWithinPartitions("place")
            .mapInArrow(work, "a long, b long"))


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    component_id is the least doc_id that links lead to, the own included.
    Copies share a fingerprint, so they are joined before any search.  Texts
    without words, nulls included, have fingerprint 0 and are linked like others.
    A document with a null doc_id is returned, but names no component.
    """
    folder = new_work_dir(documents.sparkSession, "near_duplicates")
    prints = write_parquet(fingerprints(documents, size), f"{folder}/fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(link_fingerprints(distinct, bits))
    named = distinct.join(groups, distinct["doc_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """``near_duplicates`` with fingerprints as 16 hexadecimal digits."""
    return near_duplicates(documents).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
