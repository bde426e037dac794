from stratus.llm.repeats import remove_repeats


def plain_kept(texts):
    words = {i: (text or "").encode().split() for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    kept = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for k in range(13)}
        kept[i] = (len(own), len(gone), b" ".join(w for at, w in enumerate(own) if at not in gone).decode())
    return kept


def test_kept_words_equal_a_plain_search(frame, rng):
    words = [f"w{i}" for i in range(50)] + ["é", "x\xa0y"]
    shared = [rng.choices(words, k=k) for k in (12, 13, 14, 30, 200)]
    texts = {}
    for i in rng.sample(range(-50, 2000), 300):
        parts = [rng.choices(words, k=rng.randrange(30)) for _ in range(3)] + rng.choices(shared, k=2)
        passage = rng.choice(shared)
        parts.append(passage[rng.randrange(6):])  # part of a passage, so factors overlap
        rng.shuffle(parts)
        texts[i] = rng.choice([" ", "\n", "\t "]).join(" ".join(part) for part in parts)
    texts |= {3000: None, 3001: "", 3002: "a " * 100, 3003: "a " * 90, 3004: "short text"}
    table = frame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, starts long")
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(table).collect()}
    assert found == plain_kept(texts)


def test_rows_without_an_id_and_empty_tables(frame):
    text = " ".join(map(str, range(20)))
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(frame([(None, text), (1, text), (2, text), (2, text)])).collect())
    assert found == [(0, 0), (1, 0), (2, 20), (2, 20)]
    assert remove_repeats(frame([])).count() == 0
