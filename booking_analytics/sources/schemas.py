"""Declared schemas of the twelve booking-system tables.

Every table is read with one of these schemas, so a column of the wrong type
fails the job instead of being coerced. Ids are BIGINT, the two code columns
INT, ``booking_time`` is seconds since midnight, ``created_at`` a zone-less
timestamp and money DECIMAL(12,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


BOOKINGS = _fields(
    ("id", T.LongType()),
    ("source", T.StringType()),
    ("booking_date", T.DateType()),
    ("booking_time", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("customer_id", T.LongType()),
    ("family_member_id", T.LongType()),
    ("address_id", T.LongType()),
    ("city_id", T.LongType()),
    ("lab_id", T.LongType()),
    ("lab_branch_id", T.LongType()),
    ("phlebo_id", T.LongType()),
    ("booking_by", T.StringType()),
    ("booking_by_id", T.LongType()),
    ("booking_admin_type", T.IntegerType()),
    ("booking_tracking_id", T.IntegerType()),
    ("status", T.StringType()),
    ("booking_status", T.StringType()),
    ("promocode", T.StringType()),
    ("booking_note", T.StringType()),
    ("total_admin_commission", MONEY),
    ("fixed_admin_commission", MONEY),
    ("total_actual_amount", MONEY),
    ("discount_amount", MONEY),
    ("promocode_discount_amount", MONEY),
    ("redeem_coin", MONEY),
    ("total_paid_amount", MONEY),
)

BOOKING_TESTS = _fields(
    ("booking_id", T.LongType()),
    ("source", T.StringType()),
    ("test_id", T.LongType()),
)

CUSTOMERS = _fields(
    ("id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("dob", T.DateType()),
    ("mobile_number", T.StringType()),
)

CUSTOMER_FAMILY_MEMBERS = _fields(
    ("id", T.LongType()),
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("dob", T.DateType()),
)

CUSTOMER_ADDRESSES = _fields(
    ("id", T.LongType()),
    ("customer_id", T.LongType()),
    ("pincode", T.StringType()),
    ("complete_address", T.StringType()),
)

PROMOCODES = _fields(
    ("id", T.LongType()),
    ("promocode", T.StringType()),
    ("promocode_category", T.LongType()),
)

PROMOCODE_CATEGORIES = _fields(
    ("id", T.LongType()),
    ("name", T.StringType()),
)

LAB_TESTS = _fields(
    ("id", T.LongType()),
    ("title", T.StringType()),
    ("type", T.StringType()),
    ("test_and_package_id", T.LongType()),
    ("master_name", T.StringType()),
    ("master_type", T.StringType()),
)

PERSON_NAMES = _fields(
    ("id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
)

ID_NAME = _fields(
    ("id", T.LongType()),
    ("name", T.StringType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bookings": BOOKINGS,
    "booking_tests": BOOKING_TESTS,
    "customers": CUSTOMERS,
    "customer_family_members": CUSTOMER_FAMILY_MEMBERS,
    "customer_addresses": CUSTOMER_ADDRESSES,
    "promocodes": PROMOCODES,
    "promocode_categories": PROMOCODE_CATEGORIES,
    "lab_tests": LAB_TESTS,
    "phlebos": PERSON_NAMES,
    "manages": PERSON_NAMES,
    "labs": ID_NAME,
    "cities": ID_NAME,
}

# Tables whose size stays fixed as bookings grow; Spark broadcasts them where their size allows.
FIXED_TABLES = (
    "promocodes",
    "promocode_categories",
    "lab_tests",
    "phlebos",
    "manages",
    "labs",
    "cities",
)

# Tables that grow with the data; they are always joined by a shuffle.
GROWING_TABLES = (
    "bookings",
    "booking_tests",
    "customers",
    "customer_family_members",
    "customer_addresses",
)

SOURCES = ("live", "history")
