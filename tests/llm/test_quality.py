import re
from collections import Counter

from stratus.llm.quality import judge
from tests.llm.conftest import noise


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words)}


def test_measures_equal_a_plain_count(frame, rng):
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "a " * 5000, "\x0b\x0c\rx\xa0y é𝒳 z", "x\n\nx\n x\nx ",
             "#*$%&|<> \\ ' [a]", "w1 w2 w3 w4 w5 w6 " * 300]
    texts += [noise(rng, ["a ", "b ", "c ", "é\n", "\n", "\t", "d", "# "], rng.randrange(90)) for _ in range(400)]
    table = frame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, words string")
    rows = judge(table).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain_measures(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected, texts[row.doc_id][:80]
        assert not (row.kept and row.base_failed)


def test_verdict_names_broken_rules(frame):
    prose = "The cat sat on the mat and it was warm in the sun of May."
    rows = {r.doc_id: r for r in judge(frame([(0, prose), (1, prose.replace(" ", " ## ")), (2, "xx yy zz " + " ".join(map(str, range(1000, 1020))))])).collect()}
    assert rows[0].kept and rows[0].broken == []
    assert not rows[1].kept and "symbols_per_word" in rows[1].broken
    assert not rows[2].kept and rows[2].broken == ["stop_word_share"]


def test_empty_table(frame):
    assert judge(frame([])).count() == 0
