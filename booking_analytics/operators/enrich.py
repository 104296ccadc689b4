"""Report enrichment: patient, staff, place, channel and code columns.

Each ``with_*`` function left-joins one group of lookups onto a bookings frame
and adds its report columns, so a missing match never drops a booking. Fixed
dimensions are small enough for Spark to broadcast (see :func:`report_dimensions`).
The three growing ones (holders, relatives, addresses) may be shuffled, so they
are first cut down to the rows that the bookings need, and never-matching keys
are spread, because member id 0 alone covers most bookings.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booking_analytics.functions import columns as C
from booking_analytics.functions import labels
from booking_analytics.operators.bookings import BOOKING_KEY
from booking_analytics.operators.lookups import lookup, rows_needed, spread_lookup
from booking_analytics.operators.promos import promocode_resolution
from booking_analytics.operators.test_lists import catalogue_names
from booking_analytics.sources.tables import BookingTables

REPORT_COLUMNS = [
    "id",
    "booking_date",
    "booking_time",
    "created_at",
    "slot",
    "mobile_number",
    "customer_gender",
    "customer_age",
    "booking_by",
    "created_by_name",
    "customer_type",
    "booking_stage",
    "status",
    "booking_status",
    "promocode",
    "channel",
    "lab_name",
    "city_name",
    "tests",
    "tests_type",
    "phlebo_name",
    "pincode",
    "complete_address",
    "customer_name",
    "booking_note",
    "total_actual_amount",
    "discount_amount",
    "lab_mrp",
    "promocode_discount_amount",
    "redeem_coin",
    "total_paid_amount",
]


def staff_names(people: DataFrame, alias: str) -> DataFrame:
    """(id, full name) of a staff or collector table."""
    return people.select("id", C.full_name(F.col("first_name"), F.col("last_name")).alias(alias))


def report_dimensions(tables: BookingTables) -> dict[str, DataFrame]:
    """The fixed lookups of the report, narrowed to what it shows.

    Each carries its key under a name of its own (``phlebo_key``,
    ``creator_key``, ``lab_key``, ``city_key``, ``code_key``), so the report
    joins them without renaming; ``catalogue`` holds each catalogue test's
    display name and type by ``id``.
    """
    return {
        "promos": promocode_resolution(tables.promocodes, tables.promocode_categories),
        "phlebos": tables.phlebos.select(
            F.col("id").alias("phlebo_key"),
            C.full_name(F.col("first_name"), F.col("last_name")).alias("phlebo_name"),
        ),
        "manages": tables.manages.select(
            F.col("id").alias("creator_key"),
            C.full_name(F.col("first_name"), F.col("last_name")).alias("created_by_name"),
        ),
        "labs": tables.labs.select(F.col("id").alias("lab_key"), F.col("name").alias("lab_name")),
        "cities": tables.cities.select(F.col("id").alias("city_key"), F.col("name").alias("city_name")),
        "catalogue": catalogue_names(tables.lab_tests),
    }


def promo_lookup(tables: BookingTables) -> DataFrame:
    """Resolved promotion codes."""
    promos = promocode_resolution(tables.promocodes, tables.promocode_categories)
    return promos


def with_holder(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the account holder's phone and the holder's patient fields (``holder_*``)."""
    holders = customers.select(
        "id",
        F.col("mobile_number"),
        F.col("gender").alias("holder_gender"),
        F.col("dob").alias("holder_dob"),
        C.full_name(F.col("first_name"), F.col("last_name")).alias("holder_name"),
    )
    return spread_lookup(bookings, holders, F.col("customer_id"), BOOKING_KEY)


def with_relative(bookings: DataFrame, family_members: DataFrame) -> DataFrame:
    """Add the relative's patient fields (``relative_*``); member id 0 never looks up."""
    relatives = family_members.select(
        "id",
        F.col("gender").alias("relative_gender"),
        F.col("dob").alias("relative_dob"),
        C.full_name(F.col("first_name"), F.col("last_name")).alias("relative_name"),
    )
    fm = F.col("family_member_id")
    return spread_lookup(bookings, relatives, fm, BOOKING_KEY, never_matches=C.is_holder_patient(fm))


def patient_gender() -> Column:
    return C.patient_value(F.col("family_member_id"), F.col("holder_gender"), F.col("relative_gender"))


def patient_age(as_of: datetime.date | str | Column) -> Column:
    dob = C.patient_value(F.col("family_member_id"), F.col("holder_dob"), F.col("relative_dob"))
    return C.completed_years(dob, C.as_date(as_of))


def patient_name() -> Column:
    return C.patient_value(F.col("family_member_id"), F.col("holder_name"), F.col("relative_name"))


def with_patient(
    bookings: DataFrame,
    customers: DataFrame,
    family_members: DataFrame,
    as_of,
    key: list[str] | None = None,
) -> DataFrame:
    """Add mobile_number, customer_gender, customer_age and customer_name.

    With ``key`` (columns unique per row, such as (source, id)) the lookups run
    on a narrow projection of the key and the two ids, and only the four
    results are joined back on the key: the wide booking rows are not shuffled
    by customer or member id. Without it the lookups join the frame itself,
    which suits frames that are already narrow.
    """
    if key is None:
        joined = with_relative(with_holder(bookings, customers), family_members)
        return joined.withColumns(
            {
                "customer_gender": patient_gender(),
                "customer_age": patient_age(as_of),
                "customer_name": patient_name(),
            }
        ).drop(
            "holder_gender", "holder_dob", "holder_name", "relative_gender", "relative_dob", "relative_name"
        )
    found = patient_lookup(bookings, customers, family_members, key)
    return attach_patient(bookings, found, key, as_of)


def patient_lookup(
    bookings: DataFrame, customers: DataFrame, family_members: DataFrame, key: list[str]
) -> DataFrame:
    """(key, mobile_number, customer_gender, customer_name, patient dob) from a narrow projection."""
    requests = bookings.select(*key, "customer_id", "family_member_id")
    return with_relative(with_holder(requests, customers), family_members).select(
        *key,
        "mobile_number",
        patient_gender().alias("customer_gender"),
        C.patient_value(F.col("family_member_id"), F.col("holder_dob"), F.col("relative_dob")).alias("__dob"),
        patient_name().alias("customer_name"),
    )


def attach_patient(bookings: DataFrame, found: DataFrame, key: list[str], as_of) -> DataFrame:
    """Join :func:`patient_lookup` results back on ``key`` and measure the age at ``as_of``."""
    return (
        bookings.join(found, key, "left")
        .withColumn("customer_age", C.completed_years(F.col("__dob"), C.as_date(as_of)))
        .drop("__dob")
    )


def with_address(bookings: DataFrame, addresses: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Add pincode and complete_address of the booking's address id.

    ``key`` works as in :func:`with_patient`.
    """
    narrow = addresses.select("id", "pincode", "complete_address")
    if key is None:
        return spread_lookup(bookings, narrow, F.col("address_id"), BOOKING_KEY)
    return bookings.join(address_lookup(bookings, addresses, key), key, "left")


def address_lookup(bookings: DataFrame, addresses: DataFrame, key: list[str]) -> DataFrame:
    """(key, pincode, complete_address) from a narrow projection of the address ids."""
    narrow = addresses.select("id", "pincode", "complete_address")
    requests = bookings.select(*key, "address_id")
    return spread_lookup(requests, narrow, F.col("address_id"), key).drop("address_id")


def with_lab_and_city(bookings: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    return lookup(lookup(bookings, dims["labs"], "lab_id"), dims["cities"], "city_id")


def promo_match_key() -> Column:
    """Case-folded booking promo code; NULL and empty codes match nothing."""
    code = F.col("promocode")
    return F.when(code != F.lit(""), C.code_key(code))


def with_promo_category(bookings: DataFrame, promos: DataFrame) -> DataFrame:
    """Add promocode_category and category_name of the booking's code, if any."""
    keyed = bookings.withColumn("__code_key", promo_match_key())
    right = promos.withColumnRenamed("code_key", "__promo_key")
    return keyed.join(right, F.col("__code_key") == F.col("__promo_key"), "left").drop(
        "__code_key", "__promo_key"
    )


def channel() -> Column:
    return C.channel(
        F.col("booking_by"),
        F.col("total_admin_commission"),
        F.col("fixed_admin_commission"),
        F.col("promocode_category"),
        F.col("category_name"),
    )


def with_channel(bookings: DataFrame, promos: DataFrame) -> DataFrame:
    return (
        with_promo_category(bookings, promos)
        .withColumn("channel", channel())
        .drop("promocode_category", "category_name")
    )


def code_columns(brand: str = labels.DEFAULT_BRAND) -> dict[str, Column]:
    """Columns computed from the booking row alone."""
    return {
        "slot": C.slot(F.col("booking_time")),
        "customer_type": labels.customer_type(F.col("booking_admin_type"), brand),
        "booking_stage": labels.booking_stage(F.col("booking_tracking_id")),
        "lab_mrp": C.net_lab_price(F.col("total_actual_amount"), F.col("discount_amount")),
    }


def enrich(
    bookings: DataFrame,
    tables: BookingTables,
    as_of,
    brand: str = labels.DEFAULT_BRAND,
    dims: dict[str, DataFrame] | None = None,
    keep: tuple[str, ...] = (),
    chosen: DataFrame | None = None,
    columns: list[str] = REPORT_COLUMNS,
) -> DataFrame:
    """The report ``columns``, by default all, for bookings that already carry ``tests``/``tests_type`` if these are among them.

    ``bookings`` holds one row per (source, id, *keep). The growing tables look up
    narrow key projections and join their results back on that key. If
    ``bookings`` is a small part of all bookings, ``chosen`` names the frame it was
    made from, the closer to the scan the better; most holders, relatives and
    addresses that occur in none of its rows are then left out early. Returns ``source``, the ``keep`` columns, then
    the report columns. ``as_of`` may be a column (one run date per row).
    """
    dims = dims if dims is not None else report_dimensions(tables)
    key = ["source", "id", *keep]
    holders, relatives, addresses = tables.customers, tables.customer_family_members, tables.customer_addresses
    if chosen is not None:
        holders = rows_needed(holders, chosen, "customer_id")
        relatives = rows_needed(relatives, chosen.where(~C.is_holder_patient(F.col("family_member_id"))), "family_member_id")
        addresses = rows_needed(addresses, chosen, "address_id")
    people = patient_lookup(bookings, holders, relatives, key)
    places = address_lookup(bookings, addresses, key)
    promos, phlebos, manages = dims["promos"], dims["phlebos"], dims["manages"]
    labs_, cities = dims["labs"], dims["cities"]
    out = (
        bookings.join(promos, promo_match_key() == promos["code_key"], "left")
        .join(phlebos, F.col("phlebo_id") == phlebos["phlebo_key"], "left")
        .join(manages, F.col("booking_by_id") == manages["creator_key"], "left")
        .join(labs_, F.col("lab_id") == labs_["lab_key"], "left")
        .join(cities, F.col("city_id") == cities["city_key"], "left")
        .join(people, key, "left")
        .join(places, key, "left")
    )
    derived = {
        **code_columns(brand),
        "channel": channel(),
        "customer_age": C.completed_years(F.col("__dob"), C.as_date(as_of)),
    }
    return out.select("source", *keep, *[derived[c].alias(c) if c in derived else F.col(c) for c in columns])
