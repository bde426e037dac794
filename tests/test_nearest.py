import datetime as dt
import random

from stratus.operators.nearest import attach_nearest

START = dt.datetime(2026, 9, 1)


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(3)
    at = lambda: START + dt.timedelta(minutes=30 * rng.randrange(400)) if rng.random() < 0.95 else None
    city = lambda: rng.choice([1, 1, 1, 2, None])
    others = [(city(), at(), rng.choice([1, 2, None])) for _ in range(90)]
    rows = [(k % 190, city(), at()) for k in range(200)]
    tolerance = dt.timedelta(hours=4)
    found = attach_nearest(spark.createDataFrame(rows, "id int, city int, time timestamp_ntz").repartition(3), "time",
                           spark.createDataFrame(others, "city int, slot timestamp_ntz, rank int"), "slot", "city", tolerance, ["rank"])
    expected = []
    for row in rows:
        fits = [(abs(slot - row[2]), slot, -(rank or 0), rank) for own, slot, rank in others
                if None not in (own, slot, *row) and own == row[1] and abs(slot - row[2]) <= tolerance]
        best = min(fits, default=None, key=lambda fit: fit[:3])
        expected.append((*row, best and (best[1], best[3])))
    assert sorted(map(str, expected)) == sorted(str((r.id, r.city, r.time, r.nearest and tuple(r.nearest))) for r in found.collect())
    assert sum(row[3] is not None for row in expected) > 80
