"""Bad values traced to their source, and daily outlooks as they stood, on small rows
made up for the test and against plain-Python versions of both."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from stratus.contract import RAW_TYPES
from stratus.plans.audit import trace_bad_values
from stratus.plans.models import daily_outlook_archive

SCHEMA = ", ".join(f"{c} {t}" for c, t in RAW_TYPES)
START = dt.datetime(2026, 10, 1)
GOOD = dict(city_name="Aa", city_country="DE", main_temp=50.0, main_humidity=40, weather_main="Rain", sys_pod="d")


def raw_rows(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c, _ in RAW_TYPES) for r in rows], SCHEMA)


def slot(city, hours, ingested, file, **values):
    at = START + dt.timedelta(hours=hours)
    return GOOD | dict(city_id=city, dt=int(at.replace(tzinfo=dt.timezone.utc).timestamp()), dt_txt=str(at),
                       ingested_at=ingested, source_file_name=file) | values


def test_bad_values_are_traced_to_the_run_that_brought_them(spark):
    day = lambda n: START + dt.timedelta(days=n)
    rows = [
        slot(1, 0, day(0), "a", main_humidity=101, dag_run_id="r2"), slot(1, 0, day(0), "a", dag_run_id="r1"),
        slot(1, 0, day(1), "b", main_humidity=102), slot(1, 0, day(2), "c"),
        slot(1, 3, day(0), "a"), slot(1, 3, day(1), "b", weather_main=" Smog "),
        slot(2, 0, None, "z", sys_pod="d "), slot(2, 0, day(1), "b"),
    ]
    found = {(r.city_id, r.dt_utc.hour, r.check, r.column): tuple(r)[4:] for r in trace_bad_values(raw_rows(spark, rows)).collect()}
    assert found == {
        (1, 0, "accepted_range", "main_humidity"): (2, day(0), "a", "r1", False, "c"),
        (1, 3, "accepted_values", "weather_main"): (1, day(1), "b", None, True, None),
        (2, 0, "not_null", "ingested_at"): (1, None, "z", None, False, "b"),
    }


def plain_outlooks(rows):
    rows = [r for r in rows if r["city_id"] is not None and r["ingested_at"] is not None]
    found = {}
    for city, day in {(r["city_id"], r["ingested_at"].date()) for r in rows}:
        latest = {}
        for r in sorted(rows, key=lambda r: (r["ingested_at"], r["source_file_name"])):
            if r["city_id"] == city and r["ingested_at"].date() <= day:
                latest[r["dt"]] = r
        by_date = defaultdict(list)
        for r in latest.values():
            date = dt.date.fromisoformat(r["dt_txt"][:10])
            if date >= day:
                by_date[date].append(r)
        for date, slots in by_date.items():
            temps = [Decimal(str(r["main_temp"])) for r in slots if r["main_temp"] is not None]
            mean = (sum(temps) / len(temps)).quantize(Decimal("0.01"), ROUND_HALF_UP) if temps else None
            rain = sum(Decimal(str(r.get("rain_3h") or 0)) for r in slots)
            found[city, day, date] = ((date - day).days, mean, rain, len(slots))
    return found


def test_outlooks_stand_as_they_were_forecast(spark):
    random.seed(5)
    rows = [slot(random.choice([1, 1, 2, None]), 3 * random.randrange(40),
                 random.choice([None, *[START + dt.timedelta(hours=random.randrange(140))] * 6]), f"f{i}",
                 main_temp=random.choice([None, i / 4]), rain_3h=random.choice([None, 0.5]), city_name=random.choice("ab"))
            for i in range(300)]
    found = {(r.city_id, r.issue_date, r.forecast_date): (r.lead_days, r.temp_avg, r.total_rain, r.forecast_periods)
             for r in daily_outlook_archive(raw_rows(spark, rows + rows[:50])).collect()}
    assert found == plain_outlooks(rows) and len(found) > 20
