"""Booking history without patients: pseudonyms for analysts, and personal data cleared once it has expired."""

from __future__ import annotations

import datetime
import hashlib
import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from booking_analytics.functions import columns as C
from booking_analytics.operators.bookings import BOOKING_KEY, distinct_bookings
from booking_analytics.operators.lookups import spread_lookup
from booking_analytics.plans.publish import default_target
from booking_analytics.plans.report import bookings_with_tests
from booking_analytics.settings import DEFAULT_RUN_DATE
from booking_analytics.sources.schemas import TABLE_SCHEMAS
from booking_analytics.sources.tables import BookingTables

#: Columns that could together point at a patient.
TRAITS = ["gender", "age_band", "pincode_area"]

#: Columns that describe a person or a place where one lives, by table.
PERSONAL_COLUMNS = {
    "customers": ["first_name", "last_name", "gender", "dob", "mobile_number"],
    "customer_family_members": ["first_name", "last_name", "gender", "dob"],
    "customer_addresses": ["pincode", "complete_address"],
    "bookings": ["booking_note"],
}


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text column in hexadecimal; NULL for NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def deidentified_history(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date | str = DEFAULT_RUN_DATE,
    secret: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Every booking with its patient under a pseudonym, and traits that fewer than ``k`` patients share hidden.

    A patient keeps the pseudonym over all bookings made with one ``secret``.
    Without one, a new secret is drawn, so two results cannot be linked. Query
    plans show the secret, so keep the job's event log as safe as the tables.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    bookings = distinct_bookings(t.bookings, ["booking_date", "customer_id", "family_member_id", "address_id", "lab_id"])
    member = F.col("family_member_id")
    for_holder = C.is_holder_patient(member)
    holders = t.customers.select("id", F.col("id").alias("holder"), F.col("gender").alias("holder_gender"), F.col("dob").alias("holder_dob"))
    relatives = t.customer_family_members.select("id", F.col("id").alias("relative"), F.col("gender").alias("relative_gender"), F.col("dob").alias("relative_dob"))
    found = spread_lookup(bookings, holders, F.col("customer_id"), BOOKING_KEY, never_matches=~for_holder)
    found = spread_lookup(found, relatives, member, BOOKING_KEY, never_matches=for_holder)
    found = spread_lookup(found, t.customer_addresses.select("id", "pincode"), F.col("address_id"), BOOKING_KEY)

    patient = C.patient_value(member, F.concat(F.lit("holder "), "holder"), F.concat(F.lit("relative "), "relative"))
    age = C.completed_years(C.patient_value(member, F.col("holder_dob"), F.col("relative_dob")), C.as_date(as_of))
    people = found.select(
        *BOOKING_KEY,
        keyed_hash(patient, secret or secrets.token_hex()).alias("patient_key"),
        F.trunc("booking_date", "month").alias("booking_month"),
        F.lower(C.patient_value(member, F.col("holder_gender"), F.col("relative_gender"))).alias("gender"),
        (F.floor(age / 10) * 10).cast("bigint").alias("age_band"),
        F.when(patient.isNotNull(), F.substring("pincode", 1, 2)).alias("pincode_area"),
        "lab_id",
    )
    patients = people.where("patient_key is not null").select("patient_key", *TRAITS).distinct()
    common = patients.groupBy(*[F.col(c).alias(f"common_{c}") for c in TRAITS]).agg(F.count("*").alias("patients")).where(F.col("patients") >= k)
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"common_{c}")) for c in TRAITS))
    shown = [F.when(F.col("patients").isNotNull(), F.col(c)).alias(c) for c in TRAITS]
    hidden = people.join(common, same, "left").select(*BOOKING_KEY, "patient_key", "booking_month", *shown, "lab_id")
    return bookings_with_tests(t, hidden, restrict_lines=False).select("patient_key", "booking_month", *TRAITS, "lab_id", "tests")


def personal_data_expiry(
    spark: SparkSession, tables_dir: str, keep_from: datetime.date | str = "2024-01-01", target: str | None = None
) -> DataFrame:
    """Clear personal data that no booking from ``keep_from`` on needs any more; count the cleared values by column.

    The four tables are written under ``target`` with every row, so bookings stay
    countable; the given tables are not touched. Undated bookings count as recent.
    """
    t = BookingTables.from_parquet(spark, tables_dir)
    target = target or default_target(spark, "personal_data_expiry")
    old = F.coalesce(F.col("booking_date") < C.as_date(keep_from), F.lit(False))
    recent = t.bookings.where(~old)

    def named(key: str, by: str, flag: str) -> DataFrame:
        return recent.where(F.col(by).isNotNull()).select(F.col(by).alias(key)).distinct().withColumn(flag, F.lit(True))

    def unneeded(table: DataFrame, by: str | None) -> DataFrame:
        """``table`` with ``expired``: neither its holder has a recent booking nor, if ``by`` is given, does one name the row."""
        if by is None:
            return table.join(named("id", "customer_id", "needed"), "id", "left").withColumn("expired", F.col("needed").isNull())
        held = table.join(named("customer_id", "customer_id", "active"), "customer_id", "left").join(named("id", by, "needed"), "id", "left")
        return held.withColumn("expired", F.col("active").isNull() & F.col("needed").isNull())

    tables = {
        "customers": unneeded(t.customers, None),
        "customer_family_members": unneeded(t.customer_family_members, "family_member_id"),
        "customer_addresses": unneeded(t.customer_addresses, "address_id"),
        "bookings": t.bookings.withColumn("expired", old),
    }
    counts = []
    for name, rows in tables.items():
        personal, seen = PERSONAL_COLUMNS[name], Observation(name)
        counted = rows.observe(seen, *[F.count_if(F.col("expired") & F.col(c).isNotNull()).alias(c) for c in personal])
        kept = [F.when(~F.col("expired"), F.col(c)).alias(c) if c in personal else F.col(c) for c in TABLE_SCHEMAS[name].fieldNames()]
        counted.select(*kept).write.parquet(f"{target}/{name}.parquet")
        counts += [(name, column, seen.get.get(column, 0)) for column in personal]
    return spark.createDataFrame(counts, "table_name string, column_name string, cleared bigint")
