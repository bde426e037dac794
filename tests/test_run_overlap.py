from stratus.operators.profile import run_overlap, run_summaries


def test_overlap_is_close_to_exact(spark):
    runs = {"a": range(0, 60_000), "b": range(30_000, 90_000), "c": range(100), "d": range(10 ** 6, 10 ** 6 + 5)}
    rows = None
    for name, slots in runs.items():
        part = spark.range(slots.start, slots.stop).selectExpr(f"'{name}' as dag_run_id", "nullif(id % 7, 0) as city_id", "id as dt")
        rows = part.union(part.limit(50)) if rows is None else rows.union(part)
    found = {(r.run_a, r.run_b): r for r in run_overlap(run_summaries(rows)).collect()}
    assert sorted(found) == [(a, b) for a in runs for b in runs if a < b]
    for (a, b), r in found.items():
        one, other = set(runs[a]), set(runs[b])
        for value, exact in ((r.slots_a, len(one)), (r.slots_b, len(other)), (r.shared_slots, len(one & other))):
            assert abs(value - exact) <= 0.05 * len(one | other)
    assert (found["c", "d"].slots_a, found["c", "d"].slots_b, found["c", "d"].shared_slots) == (100, 5, 0)
