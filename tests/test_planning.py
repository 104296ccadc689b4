"""Forecast, assignment, bundles and shared history against plain versions of their rules."""

import datetime
import hashlib
import hmac
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from booking_analytics.plans import planning, sharing

from conftest import sf_dir

CUTOFF = datetime.date(2024, 5, 17)
AS_OF = datetime.date(2024, 6, 15)


def table(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


def test_forecast_beats_last_week(spark):
    path = sf_dir("sf0.1")
    found = planning.collection_demand_forecast(spark, path, CUTOFF).toPandas()
    cities = table(path, "cities")["id"]
    assert len(found) == 28 * len(cities) and not found.duplicated(["city_id", "booking_date"]).any()
    assert (found["forecast"] >= 0).all()
    booked = table(path, "bookings").drop_duplicates(["id", "city_id", "booking_date"])
    demand = booked.groupby(["city_id", "booking_date"]).size()
    actual = [demand.get((c, d), 0) for c, d in zip(found["city_id"], found["booking_date"])]
    week = datetime.timedelta(days=7)
    plain = [demand.get((c, d - ((d - CUTOFF).days + 6) // 7 * week), 0) for c, d in zip(found["city_id"], found["booking_date"])]
    assert ((found["forecast"] - actual) ** 2).sum() <= 0.9 * sum((p - a) ** 2 for p, a in zip(plain, actual))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_assignment_fills_all_places(spark, sf):
    path = sf_dir(sf)
    found = planning.collector_assignment(spark, path, AS_OF).toPandas()
    collectors = set(table(path, "phlebos")["id"])
    limits = {r.phlebo_id: (r.city_id, 1 if pd.isna(r.slot_limit) else r.slot_limit) for r in table(path, "phlebo_limits").itertuples() if r.phlebo_id in collectors}
    rows = table(path, "bookings")
    rows = rows[rows["booking_date"].isin([AS_OF, AS_OF + datetime.timedelta(days=1)]) & (rows["status"].fillna("").str.strip(" ").str.lower() != "cancelled")]
    is_open = (rows["source"] == "live") & ~rows["phlebo_id"].isin(collectors)
    assert sorted(found["id"]) == sorted(set(rows[is_open]["id"]))
    rows = rows.assign(is_open=is_open)
    timed = rows[rows["booking_time"].notna()]
    start = (timed["booking_time"] // 1800).astype(int)
    load = timed.groupby(["phlebo_id", "booking_date", start])["id"].nunique().to_dict()
    waiting = timed[timed["is_open"] & timed["city_id"].notna()].groupby(["city_id", "booking_date", start])["id"].nunique()
    found["start"] = [int(s[:2]) * 2 + int(s[3:5]) // 30 if isinstance(s, str) else None for s in found["slot"]]
    given = found[found["phlebo_id"].notna()]
    for (collector, day, slot), n in given.groupby(["phlebo_id", "booking_date", "start"]).size().items():
        assert n + load.get((collector, day, slot), 0) <= limits[collector][1]
    assert all(limits[r.phlebo_id][0] == r.city_id for r in given.itertuples())
    assigned = given.groupby(["city_id", "booking_date", "start"]).size()
    for (city, day, slot), n in waiting.items():
        left = sum(max(limit - load.get((c, day, slot), 0), 0) for c, (where, limit) in limits.items() if where == city)
        assert assigned.get((city, day, slot), 0) == min(n, left)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_bundles_match_counted_sets(spark, sf):
    path = sf_dir(sf)
    names = {r.id: r.master_name.lower() for r in table(path, "lab_tests").itertuples() if isinstance(r.master_name, str)}
    bookings = set(zip(table(path, "bookings")["source"], table(path, "bookings")["id"]))
    baskets = defaultdict(set)
    for line in table(path, "booking_tests").itertuples():
        if (line.source, line.booking_id) in bookings and line.test_id in names:
            baskets[line.source, line.booking_id].add(names[line.test_id])
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    found = {tuple(r.tests): (r.bookings, r.share) for r in planning.test_bundles(spark, path, 0.02).collect()}
    expected = {pair: (n, n / len(baskets)) for pair, n in pairs.items() if n * 50 >= len(baskets)}
    assert {tests: v for tests, v in found.items() if len(tests) == 2} == expected
    assert all(n == sum(basket.issuperset(tests) for basket in baskets.values()) for tests, (n, _) in found.items())


def test_bundles_are_sought_among_frequent_pairs_only(spark):
    rows = [("live", 1, ["a", "b", "c"]), ("live", 2, ["a", "b", "d"]), ("history", 1, ["a", "c"]), ("history", 3, ["a", "d", "e"]), ("live", 4, ["a"]), ("live", 5, ["c", "e"])]
    baskets = spark.createDataFrame(rows, "source string, booking_id bigint, tests array<string>")

    def kept(fewest):
        return sorted(sorted(r.tests) for r in planning.often_paired(baskets, fewest).collect())

    assert kept(2) == [["a", "b", "c"], ["a", "b", "d"], ["a", "c"], ["a", "d"]]
    assert kept(3) == []


def test_no_bundles_without_a_frequent_pair(spark, scratch):
    tables = {
        "bookings": ("id bigint, source string", [(1, "live"), (2, "live"), (3, "live")]),
        "booking_tests": ("booking_id bigint, source string, test_id bigint", [(1, "live", 7), (1, "live", 8), (2, "live", 7), (3, "live", 8)]),
        "lab_tests": ("id bigint, master_name string", [(7, "Iron"), (8, "Lipids")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    assert planning.test_bundles(spark, scratch, 0.5).collect() == []
    assert [(r.tests, r.bookings) for r in planning.test_bundles(spark, scratch, 0.3).collect()] == [(["iron", "lipids"], 1)]


def test_shared_history_hides_patients(spark):
    path = sf_dir("sf0.01")
    found = sharing.deidentified_history(spark, path, AS_OF, secret="made up for the test").toPandas()
    rows = table(path, "bookings").drop_duplicates(["source", "id"])
    assert len(found) == len(rows)
    holders, relatives = set(table(path, "customers")["id"]), set(table(path, "customer_family_members")["id"])
    patients = [
        f"holder {int(b.customer_id)}" if b.family_member_id == 0 and b.customer_id in holders
        else f"relative {int(b.family_member_id)}" if b.family_member_id != 0 and b.family_member_id in relatives
        else None
        for b in rows.itertuples()
    ]
    keys = Counter(p and hmac.new(b"made up for the test", p.encode(), hashlib.sha256).hexdigest() for p in patients)
    assert Counter(found["patient_key"].where(found["patient_key"].notna(), None)) == keys
    assert found[found["patient_key"].isna()][sharing.TRAITS].isna().all(axis=None)
    shown = found[found[sharing.TRAITS].notna().any(axis=1)]
    assert len(shown) and (shown.groupby(sharing.TRAITS, dropna=False)["patient_key"].nunique() >= 5).all()
