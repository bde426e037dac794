from fractions import Fraction

import pytest

from stratus.llm.mixing import mix_sources, mixed_texts, source_targets

SCHEMA = "doc_id long, source string, text string, size string, target string"


def plain_targets(sizes, weights, most):
    """Share by weight, cut what is above the most, share the excess again."""
    total = left = Fraction(sum(sizes.values()))
    targets, full = dict.fromkeys(sizes, Fraction(0)), set()
    while left:
        some = {s: weights[s] for s in sizes if s not in full and weights[s]}
        if not some:
            break
        for s, weight in some.items():
            targets[s] += left * weight / sum(some.values())
        full |= {s for s in some if targets[s] >= most * sizes[s]}
        for s in full:
            targets[s] = min(targets[s], Fraction(most * sizes[s]))
        left = total - sum(targets.values())
    return targets


@pytest.mark.parametrize("most", [1, 3])
def test_targets_equal_repeated_sharing(spark, rng, most):
    for _ in range(4):
        sizes = {f"s{i}": rng.choice([0, 1, 7, 50, 3000, 10 ** 9]) for i in range(rng.choice([1, 3, 9]))}
        weights = {s: rng.choice([0, 1, 2, 5]) for s in sizes}
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
        found = {r.source: r.target for r in source_targets(rows, most).collect()}
        assert found == pytest.approx({s: float(t) for s, t in plain_targets(sizes, weights, most).items()}, rel=1e-9)


def test_budgets_are_met_to_the_word(spark, frame, rng):
    rows = [(i, rng.choices(["big", "small", "tiny", None], [2000, 100, 5, 50])[0], " ".join("w" * rng.randrange(40)), "x", "y")
            for i in range(9000)]
    rows += [(None, "big", "no id", "x", "y"), (9001, "tiny", None, "x", "y"), (9002, "blank", " \t", "x", "y"), rows[0], rows[0]]
    weights = spark.createDataFrame([("big", 1), ("small", 5), ("tiny", 5), (None, 2), ("absent", 9)], "source string, weight int")
    documents = frame(rows, SCHEMA)
    mix = mix_sources(documents, weights)
    found = mix.collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(documents.repartition(7), weights).collect()))
    sizes, taken, target, cut = {}, {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert len(found) == len(rows) and sizes["blank"] == 0 and taken["blank"] == 0
    assert sizes == {r.source: r.source_size for r in found}
    assert taken == {source: round(value) for source, value in target.items()}
    assert abs(sum(taken.values()) - sum(sizes.values())) <= len(sizes)
    assert all(r.taken <= 3 * r.size for r in found)
    for r in found:  # only the document at the cut is taken in part
        epochs = int(taken[r.source] // max(1, sizes[r.source]))
        cut.setdefault(r.source, []).append(r.taken not in (epochs * r.size, (epochs + 1) * r.size))
    assert all(sum(some) <= 1 for some in cut.values())


def test_texts_are_as_long_as_planned(spark, frame, rng):
    rows = [(i, rng.choice("ab"), "  ".join(str(k) for k in range(rng.randrange(9))), "", "") for i in range(60)]
    weights = spark.createDataFrame([("a", 1), ("b", 4)], "source string, weight int")
    documents = frame(rows, SCHEMA)
    mix = mix_sources(documents, weights)
    texts = {}
    for r in mixed_texts(documents, mix).collect():
        texts.setdefault(r.doc_id, {})[r.epoch] = r.text
    own = {i: text for i, _, text, _, _ in rows}
    for r in mix.where("taken > 0").collect():
        copies = texts.pop(r.doc_id)
        assert list(range(len(copies))) == sorted(copies)
        assert sum(len(text.split()) for text in copies.values()) == r.taken
        assert all(own[r.doc_id].split()[:len(text.split())] == text.split() for text in copies.values())
    assert not texts


def test_empty_tables(spark, frame):
    weights = spark.createDataFrame([], "source string, weight int")
    assert mix_sources(frame([], SCHEMA), weights).count() == 0
    assert [r.taken for r in mix_sources(frame([(1, "a", "two words", "", "")], SCHEMA), weights).collect()] == [0]
