import re

from stratus.llm.contamination import find_contamination


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def runs(text):
    """Of one to five words, as an item may be that short."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + size]) for size in range(1, 6) for i in range(len(words) - size + 1)}


def test_leaks_equal_an_exact_comparison(frame, rng):
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 9, 15, 31, 60]))) for _ in range(60)]
    texts = []
    for i in range(400):
        text = rng.choices(words, k=rng.randrange(60))
        leak = rng.choice(items).split()
        for _ in range(i % 4):  # the more words change, the less of the item is left
            leak[rng.randrange(len(leak))] = "changed"
        texts.append(" ".join(text + leak + rng.choices(words, k=rng.randrange(2000 if i % 50 == 0 else 60))))
    texts += [None, "", " . ", items[0].upper().replace(" ", ",\n"), items[0]]
    items += [None, "", "..."]
    documents = frame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id long")
    benchmark = frame([*enumerate(items), (0, items[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.shared, r.item_shingles) for r in find_contamination(documents, benchmark).collect()}
    expected = {}
    for d, text in enumerate(texts):
        have = runs(text)
        for i, item in enumerate(items):
            if (wanted := shingles(item)) and len(wanted & have) >= 0.8 * len(wanted):
                expected[d, i] = (len(wanted & have), len(wanted))
    assert len(expected) > 100
    assert found == expected


def test_rows_may_repeat_share_an_id_or_have_none(frame):
    leak = " ".join(f"q{i}" for i in range(20))
    documents = frame([(1, leak), (1, leak), (2, "clean text of six words here"), (2, leak), (2, leak + " end"), (None, leak), (3, "clean")])
    found = find_contamination(documents, frame([(9, leak)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.shared, r.item_shingles) for r in found) == [(0, 16, 16), (1, 16, 16), (2, 16, 16)]


def test_empty_tables(frame):
    some, none = frame([(1, "a b c d e f g")]), frame([])
    for documents, items in ((some, none), (none, some), (none, none)):
        assert find_contamination(documents, items.withColumnRenamed("doc_id", "item_id")).count() == 0
