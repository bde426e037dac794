import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from stratus.llm.sharding import assign_shards, document_shards, jump_shard


def test_an_added_shard_takes_rows_only_into_itself(spark):
    for shards in (1, 2, 24, 100, 1000):
        rows = spark.range(20000).select(jump_shard(F.col("id"), shards).alias("a"), jump_shard(F.col("id"), shards + 1).alias("b")).collect()
        moved = [r.b for r in rows if r.a != r.b]
        assert set(moved) <= {shards}
        assert abs(len(moved) - 20000 / (shards + 1)) < 6 * (20000 / (shards + 1)) ** 0.5
        assert {r.a for r in rows} <= set(range(shards))
    with pytest.raises(ValueError):
        jump_shard(F.col("id"), 0)


def plain_shard(key, shards):
    """Jump from shard to shard, each drawn from a hash of the key and the one before."""
    at, after = -1, 0
    while after < shards:
        at = after
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        draw = (xxhash.xxh64_intdigest(at.to_bytes(8, "little"), seed) >> 33) + 1
        after = int((at + 1) * (2.0 ** 31 / draw))
    return at


def test_shards_sizes_and_checksums_equal_a_plain_calculation(frame, rng):
    texts = {i: "".join(rng.choices("aé𝒳 ", k=rng.randrange(9))) for i in range(-50, 300)}
    for r in document_shards(frame(list(texts.items())), 24).collect():
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        assert (r.shard, r.grown_shard) == (plain_shard(r.doc_id, 24), plain_shard(r.doc_id, 25))


def test_slots_have_no_gaps(frame):
    rows = [(i, "é" * (i % 9)) for i in range(3000)] + [(None, None), (5, "again"), (5, "again")]
    table = frame([(*r, 1) for r in rows], "doc_id long, text string, shard long")
    found = document_shards(table, 24).collect()
    assert len(found) == len(rows)
    slots = Counter((r.shard, r.slot) for r in found)
    sizes = Counter(r.shard for r in found)
    assert set(slots) == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}
    assert {(r.size, r.text_crc32) for r in found if r.doc_id is None} == {(8, 0)}
    assert assign_shards(table, "doc_id", 3).count() == len(rows)


def test_empty_table(frame):
    assert document_shards(frame([]), 24).count() == 0
