import xxhash

from stratus.llm import near_duplicates as nd
from stratus.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, linked):
    names, left = {}, set(nodes)
    for root in sorted(nodes):
        stack = [root] if root in left else []
        left.discard(root)
        while stack:
            one = stack.pop()
            names[one] = root
            near = {x for x in left if linked(one, x)}
            left -= near
            stack += near
    return names


def test_fingerprints(rng):
    for text in [None, "", " \n", "One", "A b C d", "É é Z z q", "a " * 300, " ".join(str(rng.random()) for _ in range(500))]:
        assert nd.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_all_near_fingerprints_are_connected(spark, rng):
    prints = set()
    for size in [1] * 300 + [5] * 40 + [300]:  # one large cloud of fingerprints around a centre
        centre = rng.getrandbits(64)
        for _ in range(size):
            value = centre
            for bit in rng.sample(range(64), rng.randrange(5)):
                value ^= 1 << bit
            prints.add(value)
    prints = dict(enumerate(sorted(prints, key=lambda _: rng.random())))
    table = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "doc_id long, fingerprint long")
    links = nd.link_fingerprints(table.repartition(3)).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links)
    edges = {frozenset(link) for link in links}
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4
    assert least_reachable(prints, lambda a, b: frozenset((a, b)) in edges) == least_reachable(prints, near)


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5), (None, 1), (9, 200), (200, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 3: 3, 7: 3, 8: 8, 9: 8, 200: 8}


def test_groups_of_documents(frame):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(4, text), (2, text.upper()), (9, text + " end"), (5, None), (3, " "), (8, "other words of its own here"), (None, text), (8, "other words of its own here")]
    table = frame([(*r, 0) for r in rows], "doc_id long, text string, component long")
    found = sorted((r.doc_id or 0, r.component_id) for r in nd.near_duplicate_report(table).collect())
    assert found == [(0, 2), (2, 2), (3, 3), (4, 2), (5, 3), (8, 8), (8, 8), (9, 2)]
    assert nd.near_duplicates(frame([])).count() == 0
