"""Estimates of lead times and shared patients against exact values."""

import datetime
from collections import defaultdict
from itertools import combinations

import pytest

from booking_analytics.plans import finance
from booking_analytics.sources.tables import BookingTables

from conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lead_times_lie_between_the_exact_quantiles(spark, sf, scratch):
    bookings = BookingTables.from_parquet(spark, sf_dir(sf)).bookings
    rows = {(r.source, r.id): r for r in bookings.select("source", "id", "city_id", "booking_date", "booking_time", "created_at").collect()}
    finance.lead_time_quantiles(spark, sf_dir(sf), summaries=f"{scratch}/summaries")
    summaries = spark.read.parquet(f"{scratch}/summaries")
    for first, last in (("2023-07-01", "2024-06-14"), ("2024-02-28", "2024-03-02")):
        exact = defaultdict(list)
        for r in rows.values():
            if r.booking_date and first <= str(r.booking_date) <= last and r.booking_time is not None:
                due = datetime.datetime.combine(r.booking_date, datetime.time()) + datetime.timedelta(seconds=r.booking_time)
                exact[r.city_id].append((due - r.created_at) / datetime.timedelta(days=1))
        found = {r.city_id: r for r in finance.lead_times_between(summaries, first, last).collect()}
        assert {city: r.bookings for city, r in found.items()} == {city: len(days) for city, days in exact.items()}
        for city, days in exact.items():
            days.sort()
            for name, low, high in (("p50", 0.49, 0.51), ("p90", 0.89, 0.91), ("p99", 0.98, 1)):
                least, most = (days[max(0, -int(-share * len(days) // 1) - 1)] for share in (low, high))
                assert least - 1e-9 <= found[city][name] <= most + 1e-9


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_shared_patients_are_close_to_the_exact_number(spark, sf):
    tables = BookingTables.from_parquet(spark, sf_dir(sf))
    known = {r.id for r in tables.labs.collect()}
    patients = defaultdict(set)
    for r in tables.bookings.select("lab_id", "customer_id", "family_member_id").collect():
        if r.lab_id in known and None not in (r.customer_id, r.family_member_id):
            patients[r.lab_id].add((r.customer_id, r.family_member_id))
    found = {(r.lab_a, r.lab_b): r.shared_est for r in finance.patients_shared_by_labs(spark, sf_dir(sf)).collect()}
    assert set(found) == set(combinations(sorted(patients), 2))
    for (a, b), estimate in found.items():
        assert abs(estimate - len(patients[a] & patients[b])) <= 0.005 * len(patients[a] | patients[b])
