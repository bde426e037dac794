"""Pack documents into training sequences beside lexically similar ones.

Documents are routed by content: first to the nearest of some content groups, which are fitted on
a sample, and inside a group by the least hash of their runs of tokens, so copies and near copies follow
each other.  That order is cut into index shards of bounded size, each with an inverted index
scored by BM25.  A group larger than a shard simply fills several.

A sequence begins with a seed document, which asks the index of its shard with all its tokens for
neighbours that are still unused, and is filled with them, the best first.  A document that
doesn't fit is cut, and its rest opens the next sequence, so only the last one of a shard is padded.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import new_work_dir
from stratus.store import write_parquet

SEQUENCE_TOKENS, END_TOKEN = 2048, 1
SHARD_TOKENS, SHARD_DOCUMENTS = 1 << 21, 2048
VOCABULARY = 1 << 16
_K1, _B = 1.2, 0.75
#: Content groups, the most documents to fit them on, and the size of the vectors they are compared by.
GROUPS, SAMPLE_DOCUMENTS, DIMENSIONS = 64, 4096, 512
_RUN, _AT_ONCE = 3, 256
#: A token that one in so many texts has gets a row with a place for every text, not a list.
_FREQUENT = 8

#: How the vocabulary's tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary, a file of base64 text and id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Statistics(NamedTuple):
    """What BM25 has to know of a collection: its size, mean length, and how many
    documents have each token."""
    documents: int
    mean: float
    found: np.ndarray

    def rarity(self) -> np.ndarray:
        return np.log1p((self.documents - self.found + 0.5) / (self.found + 0.5)).astype(np.float32)


def statistics(texts: list[np.ndarray]) -> Statistics:
    """The statistics of a collection that is at hand."""
    found = np.zeros(VOCABULARY, np.int64)
    for ids in texts:
        found[np.unique(ids)] += 1
    return Statistics(len(texts), sum(map(len, texts)) / max(1, len(texts)), found)


class Index:
    """An inverted index: for each token the texts that have it, with their BM25 weights.
    Frequent tokens have a row with a weight for every text, which is faster to add."""

    def __init__(self, texts: list[np.ndarray], known: Statistics):
        sizes = np.array([len(ids) for ids in texts])
        owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
        pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) << 32 | owner, return_counts=True)
        term, self.owner = pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int32)
        length = _K1 * (1 - _B + _B * sizes / known.mean)
        self.weight = (known.rarity()[term] * counts * (_K1 + 1) / (counts + length[self.owner])).astype(np.float32)
        self.count = np.bincount(term, minlength=VOCABULARY)
        self.first = np.cumsum(self.count) - self.count
        frequent = np.flatnonzero(self.count * _FREQUENT > len(texts))
        self.row = np.full(VOCABULARY, -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(texts)), np.float32)
        own = np.flatnonzero(self.row[term] >= 0)
        self.rows[self.row[term[own]], self.owner[own]] = self.weight[own]

    def scores(self, text: np.ndarray) -> np.ndarray:
        """The score of every text of the index, over all distinct tokens of ``text``."""
        terms = np.unique(text)
        row = self.row[terms]
        total = np.add.reduce(self.rows[row[row >= 0]], axis=0)
        rare = terms[row < 0]
        first, count = self.first[rare], self.count[rare]
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return total + np.bincount(self.owner[at], self.weight[at], minlength=len(total))


def pack_shard(texts: list[np.ndarray], room: int = SEQUENCE_TOKENS,
               known: Statistics | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (text, start, length, sequence, offset) that hold each token once.

    All sequences but the last are full.  Each is begun by the rest of a text that was
    cut, or else by the first unused one, and filled with its unused neighbours,
    then with the next unused texts.  ``known`` describes the collection that
    the texts are from, by default themselves.
    """
    index, used, following = Index(texts, known or statistics(texts)), np.zeros(len(texts), bool), 0
    sequence = offset = 0
    waiting: list[int] = []
    for _ in texts:
        while waiting and used[waiting[-1]]:
            waiting.pop()
        if not waiting:
            while used[following]:
                following += 1
            waiting.append(following)
        text = waiting.pop()
        used[text] = True
        start, size = 0, len(texts[text])
        opens = offset == 0
        while start < size:
            length = min(size - start, room - offset)
            yield text, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == room:
                sequence, offset, opens = sequence + 1, 0, True
        if opens and offset:  # this text is the seed of the open sequence
            near = index.scores(texts[text])
            unused = np.flatnonzero(~used & (near > 0))
            waiting = unused[np.argsort(-near[unused], kind="stable")][::-1].tolist()


def _shards(batches: Iterator[pa.RecordBatch], name: str, most_tokens: int = SHARD_TOKENS,
            most: int = SHARD_DOCUMENTS) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """The column ``name`` and the tokens of the rows, in shards of bounded size."""
    keys: list[int | None] = []
    texts: list[np.ndarray] = []
    tokens = 0
    for batch in batches:
        for key, ids in zip(batch[name], batch["ids"]):
            keys.append(key.as_py())
            texts.append(np.frombuffer(ids.as_py(), np.uint16))
            tokens += len(texts[-1])
            if tokens >= most_tokens or len(texts) >= most:
                yield keys, texts
                keys, texts, tokens = [], [], 0
    if texts:
        yield keys, texts


def tokenize(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, a key of its own and the token ids, as 16-bit numbers, of every row."""
    import tiktoken

    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens=SPECIAL)
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = [np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_TOKEN)
                   .astype(np.uint16).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(range(key, key + len(ids)), pa.int64()),
                                              pa.array(ids, pa.binary())], ["doc_id", "key", "ids"])
            key += len(ids)

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, key long, ids binary")


def collection_statistics(tokens: DataFrame) -> Statistics:
    """The statistics of a tokenized table; their size is that of the vocabulary."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(VOCABULARY + 2, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                own = np.frombuffer(ids.as_py(), np.uint16)
                sums[np.unique(own)] += 1
                sums[VOCABULARY:] += 1, len(own)
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["term", "n"])

    sums = np.zeros(VOCABULARY + 2, np.int64)
    for term, n in tokens.select("ids").mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        sums[term] = n
    count, size = sums[VOCABULARY:].tolist()
    return Statistics(count, size / max(1, count), sums[:VOCABULARY])


def _vectors(texts: list[np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of the rarities of each text's distinct tokens, folded to ``DIMENSIONS``."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, ids in zip(vectors, texts):
        terms = np.unique(ids)
        row[:] = np.bincount(terms % DIMENSIONS, rarity[terms], minlength=DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_groups(texts: list[np.ndarray], known: Statistics, groups: int = GROUPS) -> np.ndarray:
    """Centres of content groups: unit vectors, found by spherical k-means."""
    vectors = _vectors(texts, known.rarity())
    centres = vectors[np.linspace(0, len(vectors) - 1, min(groups, len(vectors))).astype(int)]
    for _ in range(8 if texts else 0):
        nearest = (vectors @ centres.T).argmax(axis=1)
        for group in np.unique(nearest):
            centre = vectors[nearest == group].sum(axis=0)
            centres[group] = centre / max(np.linalg.norm(centre), 1e-9)
    return centres


def least_run(ids: np.ndarray) -> int:
    """The least hash of all runs of ``_RUN`` tokens: texts share it as often as they share runs."""
    ids = ids.astype(np.uint64)
    if len(ids) < _RUN:
        ids = np.r_[ids, np.zeros(_RUN - len(ids), np.uint64)]
    runs = ids[:len(ids) - _RUN + 1].copy()
    for k in range(1, _RUN):
        runs = runs << np.uint64(16) | ids[k:len(ids) - _RUN + 1 + k]
    runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    runs = (runs ^ runs >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return int((runs >> np.uint64(1)).min())


def route(tokens: DataFrame, known: Statistics) -> DataFrame:
    """The tokens in the order of their content, ready to be cut into index shards.

    The content groups are fitted on at most about ``SAMPLE_DOCUMENTS`` rows, drawn by the hash of their tokens.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, known.documents))
    drawn = F.pmod(F.xxhash64("ids"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)
    # Copies hash alike, so only one of them is taken.
    sample = tokens.where(drawn).select("ids").distinct().orderBy(F.xxhash64("ids")).limit(SAMPLE_DOCUMENTS)
    texts = [np.frombuffer(ids, np.uint16) for ids, in sample.collect()]
    shared = tokens.sparkSession.sparkContext.broadcast((fit_groups(texts, known), known.rarity()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, rarity = shared.value
        for whole in batches:
            for at in range(0, len(whole), _AT_ONCE):
                batch = whole.slice(at, _AT_ONCE)
                texts = [np.frombuffer(ids.as_py(), np.uint16) for ids in batch["ids"]]
                group = (_vectors(texts, rarity) @ centres.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group, pa.int64()), pa.array(map(least_run, texts), pa.int64())],
                                                 [*batch.schema.names, "content", "run"])

    place = ["content", "run", "key"]
    return (tokens.mapInArrow(work, "doc_id long, key long, ids binary, content long, run long")
            .repartitionByRange(*place).sortWithinPartitions(*place))


def best_matches(tokens: DataFrame, known: Statistics) -> DataFrame:
    """key, match and score: for each document the one that its index shard puts first,
    itself aside.  It serves to measure how much of the best matches the shards keep together."""
    shared = tokens.sparkSession.sparkContext.broadcast(known)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _shards(batches, "key"):
            index, found = Index(texts, shared.value), []
            for at, text in enumerate(texts):
                near = index.scores(text)
                near[at] = -1
                found.append((keys[at], keys[int(near.argmax())], near.max()))
            found = [row for row in found if row[2] > 0]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in
                                              enumerate((pa.int64(), pa.int64(), pa.float64()))], ["key", "match", "score"])

    return route(tokens, known).mapInArrow(work, "key long, match long, score double")


def pack_documents(documents: DataFrame, vocabulary: str | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset of
    every piece of every document.

    A document is its tokens and ``END_TOKEN``; a null text is empty, so it has that one.
    ``vocabulary`` is a rank file, by default byte_bpe_50k.tiktoken in the
    folder that TOKENIZER_DIR names; its size is fixed, and tasks get its contents.
    """
    spark = documents.sparkSession
    tokens = write_parquet(tokenize(documents, vocabulary), new_work_dir(spark, "packing"))
    known = collection_statistics(tokens)
    shared = spark.sparkContext.broadcast(known)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 40
        for ids, texts in _shards(batches, "doc_id"):
            rows = [(ids[text], start, length, zlib.crc32(texts[text][start:start + length].astype("<u4").tobytes()),
                     len(texts[text]), sequences + sequence, offset)
                    for text, start, length, sequence, offset in pack_shard(texts, room, shared.value)]
            sequences = rows[-1][5] + 1
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    return route(tokens, known).select("doc_id", "ids").mapInArrow(work, ", ".join(f"{name} long" for name in names))
