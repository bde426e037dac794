import hashlib
from fractions import Fraction

from stratus.llm.periodic import find_runs, periodic_runs, run_report
from tests.llm.conftest import noise


def plain_runs(words):
    """Every stretch that is long enough, tried period by period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng):
    """Made-up words with loops, also inside loops and with single words changed."""
    words = rng.choices("abc" if rng.random() < 0.3 else [f"w{i}" for i in range(30)], k=rng.randrange(40))
    for _ in range(rng.randrange(4)):
        unit = words[-rng.randrange(1, 12):] or ["x"]
        words += (unit * rng.randrange(1, 12))[:rng.randrange(1, 90)]
        if rng.random() < 0.4:
            words += words[-60:] * 3
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "odd"
    return words


def test_runs_equal_a_plain_search(rng):
    texts = [looping(rng) for _ in range(600)] + [[], ["a"] * 23, ["a"] * 24, ["a"] * 1000, list("abcdefgh") * 3, list("abcdefghi") * 3]
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [list(fibonacci[-1]), list(fibonacci[-1][:300]) * 4]
    found = find_runs([[word.encode() for word in words] for words in texts])
    assert found == [plain_runs(words) for words in texts]
    assert sum(map(bool, found)) > 200


def test_long_texts_take_seconds(rng):
    words = [str(rng.randrange(5000)).encode() for _ in range(300_000)]
    texts = [words[:-1000] + [b"again"] * 1000, [b"one"] * 300_000, words[:100_000] * 3]
    assert find_runs(texts) == [[(299_000, 1000, 1)], [(0, 300_000, 1)], [(0, 300_000, 100_000)]]


def test_report_describes_runs_and_collapsed_texts(frame, rng):
    texts = {i: rng.choice([" ", "\n", "\t "]).join(looping(rng)) for i in range(80)}
    texts |= {100: None, 101: "", 102: " \n", 103: "é𝒳 " * 30, 104: noise(rng, ["\x00", "\xa0", " "], 300)}
    rows = [(i, text, 1) for i, text in texts.items()] + [(7, texts[7], 1), (None, "a " * 30, 1)]
    found = run_report(frame(rows, "doc_id long, text string, runs long")).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _, _ in rows)
    for r in found:
        words = (texts[r.doc_id] if r.doc_id is not None else "a " * 30) or ""
        words = words.encode().split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in gone)).hexdigest()


def test_empty_table(frame):
    assert periodic_runs(frame([])).count() == 0
