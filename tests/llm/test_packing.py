import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from stratus.llm.packing import Index, best_matches, collection_statistics, pack_documents, pack_shard, statistics, tokenize
from stratus.store import write_parquet
from tests.llm.conftest import noise


def test_pieces_hold_every_token_once(frame, rng):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = ["the ", "cat's", "\n\n", "  ", "é𝒳", "<|endoftext|>", "<|im_start|>", "12345", "\t", "!?", "\x00", " "]
    texts = [None, "", "a" * 3000] + [noise(rng, pieces, rng.choice([3, 50, 900])) for _ in range(200)]
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]
    rows = pack_documents(frame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start long")).collect()
    after, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == after.get(r.doc_id, 0) and r.length > 0 and r.doc_tokens == len(ids[r.doc_id])
        after[r.doc_id] = r.start + r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert after == {i: len(own) for i, own in enumerate(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= sum(map(len, ids)) / 2048 + 3  # one padded sequence a task


def test_similar_documents_share_a_sequence(rng):
    # Topics have tokens of their own; neighbours of a seed should be of its topic.
    topics = [t for t in range(8) for _ in range(8)]
    rng.shuffle(topics)
    texts = [np.array(rng.choices(range(1000 * t, 1000 * t + 40), k=100) + rng.choices(range(20000, 20050), k=20), np.uint16) for t in topics]
    beside = {}
    for text, _, length, sequence, _ in pack_shard(texts, room=480):
        beside.setdefault(sequence, []).append(topics[text])
    same = sum(len(own) - len(set(own)) for own in beside.values())
    assert same >= 0.6 * (len(texts) - len(beside))


def test_similar_documents_meet_from_different_partitions(spark, rng, scratch_dir):
    words = [noise(rng, list("abcdefghijklmnopqrstuvwxyz"), 6) for _ in range(800)]
    topics = [words[k:k + 20] for k in range(0, 800, 20)]
    rows = [(i, " ".join(rng.choices(topics[i % 40], k=40))) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(2, "doc_id")
    tokens = write_parquet(tokenize(documents), f"{scratch_dir}/tokens")
    ids = {r.key: r.doc_id for r in tokens.collect()}
    matches = {ids[r.key]: ids[r.match] for r in best_matches(tokens, collection_statistics(tokens)).collect()}
    assert matches == {i: (i + 40) % 80 for i in range(80)}
    places = {}
    room = 2 * max(len(r.ids) // 2 for r in tokens.collect())  # for a document and its match
    for r in pack_documents(documents, room=room).collect():
        places.setdefault(r.doc_id, set()).add(r.sequence_id)
    assert sum(bool(places[i] & places[i + 40]) for i in range(40)) >= 30


def test_scores_count_every_shared_token(rng):
    texts = [np.array([rng.randrange(int(rng.choice([5, 60, 3000]))) for _ in range(rng.choice([1, 40, 300]))], np.uint16)
             for _ in range(90)]
    index = Index(texts, statistics(texts))
    found, mean = [set(t.tolist()) for t in texts], np.mean([len(t) for t in texts])
    idf = {t: np.log1p((90 - n + 0.5) / (n + 0.5)) for t in set().union(*found) for n in [sum(t in f for f in found)]}
    count = [dict(zip(*map(np.ndarray.tolist, np.unique(t, return_counts=True)))) for t in texts]
    expected = [[sum(idf[t] * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(text) / mean)) for t in query & c.keys())
                 for text, c in zip(texts, count)] for query in found]
    np.testing.assert_allclose([index.scores(text) for text in texts], expected, rtol=1e-4)


def test_many_weak_tokens_outweigh_few_strong_ones():
    # The seed shares its 8 rarest tokens with one text and 100 more frequent ones with another.
    rare, common = np.arange(8), np.arange(100, 200)
    texts = [np.r_[rare, common], np.r_[rare, 300:400], common, *[np.r_[common[k::4], 500 + k] for k in range(4)]]
    pieces = list(pack_shard([t.astype(np.uint16) for t in texts], room=208))
    assert [text for text, *_ in pieces][:2] == [0, 2]


def test_copies_lie_in_one_shard_wherever_they_were_read(spark, rng, scratch_dir):
    words = [noise(rng, list("abcdefghijklmnopqrstuvwxyz"), 5) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(2500)]
    changed = [text.replace(text.split()[30], "changed", 1) for text in texts]
    documents = spark.createDataFrame(list(enumerate(texts + changed)), "doc_id long, text string").repartition(4)
    tokens = write_parquet(tokenize(documents), f"{scratch_dir}/tokens")
    ids = {r.key: r.doc_id for r in tokens.select("key", "doc_id").collect()}
    found = best_matches(tokens, collection_statistics(tokens)).collect()
    assert len(found) == 5000 and sum(ids[r.match] % 2500 == ids[r.key] % 2500 for r in found) >= 4500


def test_empty_table(frame):
    assert pack_documents(frame([])).count() == 0
