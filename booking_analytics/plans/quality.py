"""Data-quality queries over the raw booking tables.

They count and list what the report silently tolerates: dangling references,
re-extracted copies, ids in both sources, lines without bookings, unknown
tests and codes, and records that belong to another account holder. Counts
are pre-aggregated per distinct value before any shuffle join, so a hot value
(member id 0, an unknown test id) costs one row per task, not one per booking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booking_analytics.functions import columns as C
from booking_analytics.operators import enrich as E
from booking_analytics.operators.bookings import distinct_bookings
from booking_analytics.operators.lookups import spread_lookup
from booking_analytics.operators.test_lists import LINE_KEY
from booking_analytics.plans.report import bookings_with_tests
from booking_analytics.session import shared_dir
from booking_analytics.sources.tables import BookingTables

KEY = ["source", "id"]

# Reference columns checked by dangling_references:
# (table, column, referenced table); each is matched against the referenced id.
REFERENCES = [
    ("bookings", "customer_id", "customers"),
    ("bookings", "family_member_id", "customer_family_members"),
    ("bookings", "address_id", "customer_addresses"),
    ("bookings", "city_id", "cities"),
    ("bookings", "lab_id", "labs"),
    ("bookings", "phlebo_id", "phlebos"),
    ("bookings", "booking_by_id", "manages"),
    ("booking_tests", "test_id", "lab_tests"),
    ("promocodes", "promocode_category", "promocode_categories"),
    ("customer_family_members", "customer_id", "customers"),
    ("customer_addresses", "customer_id", "customers"),
]


def _tables(spark: SparkSession, tables_dir: str) -> BookingTables:
    return BookingTables.from_parquet(spark, tables_dir)


def _references(t: BookingTables, table: str, refs: list[tuple[str, str, str]]) -> DataFrame:
    """(table_name, column_name, target, value) for every row of ``table`` and each of its references."""
    pairs = F.array(
        *[
            F.struct(F.lit(column).alias("column_name"), F.lit(target).alias("target"), F.col(column).alias("value"))
            for _, column, target in refs
        ]
    )
    return (
        t.table(table)
        .select(F.explode(pairs).alias("r"))
        .select(F.lit(table).alias("table_name"), "r.column_name", "r.target", "r.value")
    )


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference column: rows pointing at no row of the referenced table, and NULL rows.

    All reference values are counted in one aggregation (combined per task
    before the shuffle, so member id 0 is one row per task) and all target ids
    de-duplicated in another; only those two small results are joined.
    """
    t = _tables(spark, tables_dir)
    by_table: dict[str, list[tuple[str, str, str]]] = {}
    for ref in REFERENCES:
        by_table.setdefault(ref[0], []).append(ref)
    values = None
    for table, refs in by_table.items():
        part = _references(t, table, refs)
        values = part if values is None else values.unionByName(part)
    counts = values.groupBy("table_name", "column_name", "target", "value").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for target in sorted({r[2] for r in REFERENCES}):
        ids = t.table(target).select(F.lit(target).alias("target"), F.col("id").alias("value"))
        targets = ids if targets is None else targets.unionByName(ids)
    known = targets.distinct().withColumn("known", F.lit(True))
    matched = counts.join(known, ["target", "value"], "left")
    sentinel = (F.col("column_name") == "family_member_id") & (F.col("value") == 0)
    dangling = F.col("value").isNotNull() & F.col("known").isNull() & ~F.coalesce(sentinel, F.lit(False))
    summary = matched.groupBy("table_name", "column_name").agg(
        F.sum(F.when(dangling, F.col("n")).otherwise(0)).alias("dangling_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
    )
    # The eleven checked references: small by construction.
    listed = F.broadcast(
        spark.createDataFrame([(a, b) for a, b, _ in REFERENCES], "table_name string, column_name string")
    )
    return listed.join(summary, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("dangling_rows", F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
    )


def _repeat_counts(df: DataFrame, table: str) -> DataFrame:
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return variants.groupBy("source").agg(
        F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table).alias("table_name"),
        "source",
        F.col("total_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def duplicate_booking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows of bookings and booking_tests, per source."""
    t = _tables(spark, tables_dir)
    return _repeat_counts(t.bookings, "bookings").unionByName(_repeat_counts(t.booking_tests, "booking_tests"))


def cross_source_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by both sources, the two copies side by side.

    One aggregation by id finds them; only their test lines are looked up.
    """
    t = _tables(spark, tables_dir)
    fields = ["status", "booking_tracking_id", "phlebo_id", "booking_date"]
    sides = ("live", "history")

    def copy_of(source: str, columns: list[str]) -> Column:
        return F.max(F.when(F.col("source") == source, F.struct(*columns))).alias(source)

    both = t.bookings.groupBy("id").agg(*(copy_of(x, fields) for x in sides)).where("live is not null and history is not null")
    copies = F.explode(F.array(*(F.struct(F.lit(x).alias("source"), F.col(x).alias("copy")) for x in sides))).alias("c")
    rows = both.select("id", copies).select("id", "c.source", "c.copy.*")
    found = bookings_with_tests(t, rows, restrict_lines=True).groupBy("id").agg(*(copy_of(x, [*fields, "tests"]) for x in sides))
    shown = [("status", "status"), ("booking_tracking_id", "tracking_id"), ("phlebo_id", "phlebo_id"), ("tests", "tests")]
    return found.select(
        "id",
        *[F.col(f"{x}.{field}").alias(f"{x}_{name}") for field, name in shown for x in sides],
        F.coalesce(F.col("live.booking_date") == F.col("history.booking_date"), F.lit(False)).alias("same_date"),
    )


def _catalogue_ids(t: BookingTables) -> DataFrame:
    """Catalogue test ids, ``known`` where the test has a name to show."""
    return t.lab_tests.select(F.col("id").alias("test_id"), F.coalesce("title", "master_name").isNotNull().alias("known"))


def _line_stats(t: BookingTables) -> DataFrame:
    """Per (source, booking_id): line count and whether any line yields a test name."""
    lines = t.booking_tests.join(_catalogue_ids(t), "test_id", "left")
    return lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max(F.coalesce(F.col("known"), F.lit(False))).alias("resolves"),
    )


def bookings_without_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings with no lines in their own source, or only lines that yield no test name."""
    t = _tables(spark, tables_dir)
    b = distinct_bookings(t.bookings, ["booking_date"])
    stats = _line_stats(t).withColumnRenamed("booking_id", "id")
    joined = b.join(stats, KEY, "left")
    return joined.where(F.col("resolves").isNull() | ~F.col("resolves")).select(
        *KEY, "booking_date", F.col("line_count").isNotNull().alias("has_lines")
    )


def orphan_test_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose booking is absent from their own source."""
    t = _tables(spark, tables_dir)
    counts = t.booking_tests.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("line_count"))
    keys = t.bookings.select("source", F.col("id").alias("booking_id")).distinct()
    orphans = counts.join(keys, LINE_KEY, "left_anti")
    sources = t.bookings.groupBy(F.col("id").alias("booking_id")).agg(F.collect_set("source").alias("sources"))
    return orphans.join(sources, "booking_id", "left").select(
        "source",
        "booking_id",
        "line_count",
        F.coalesce(
            F.exists(F.col("sources"), lambda s: s != F.col("source")), F.lit(False)
        ).alias("in_other_source"),
    )


def unknown_test_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered test ids the catalogue does not know, with how often they are ordered."""
    t = _tables(spark, tables_dir)
    known = t.lab_tests.select(F.col("id").alias("test_id"))
    unknown = t.booking_tests.where(F.col("test_id").isNotNull()).join(
        known, "test_id", "left_anti"
    )
    per_booking = unknown.groupBy("test_id", *LINE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_booking.groupBy("test_id").agg(
        F.sum("n").cast("bigint").alias("line_count"), F.count(F.lit(1)).cast("bigint").alias("booking_count")
    )


def duplicate_promocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion codes entered more than once when case is ignored."""
    p = _tables(spark, tables_dir).promocodes
    grouped = p.groupBy(C.code_key(F.col("promocode")).alias("code_key")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("promocode_category").alias("category_count"),
        F.array_join(F.array_sort(F.collect_set("promocode")), " | ").alias("spellings"),
    )
    return grouped.where(F.col("row_count") >= 2).select(
        "code_key", F.col("row_count").cast("bigint"), F.col("category_count").cast("bigint"), "spellings"
    )


def unmapped_label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-type and stage codes that decode to no label, with their booking counts."""
    b = distinct_bookings(_tables(spark, tables_dir).bookings, ["booking_admin_type", "booking_tracking_id"])
    codes = F.array(
        F.struct(F.lit("booking_admin_type").alias("code_name"), F.col("booking_admin_type").alias("code_value")),
        F.struct(F.lit("booking_tracking_id").alias("code_name"), F.col("booking_tracking_id").alias("code_value")),
    )
    exploded = b.select(F.explode(codes).alias("c")).select("c.code_name", "c.code_value")
    value = F.col("code_value")
    in_range = F.when(F.col("code_name") == "booking_admin_type", value.between(1, 5)).otherwise(value.between(1, 9))
    return (
        exploded.where(value.isNull() | ~in_range)
        .groupBy("code_name", "code_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("booking_count"))
    )


def patient_holder_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose relative or address belongs to another account holder."""
    t = _tables(spark, tables_dir)
    b = distinct_bookings(t.bookings, ["customer_id", "family_member_id", "address_id"]).where(
        F.col("customer_id").isNotNull()
    )
    members = t.customer_family_members.select("id", F.col("customer_id").alias("member_owner"))
    addresses = t.customer_addresses.select("id", F.col("customer_id").alias("address_owner"))
    fm = F.col("family_member_id")
    out = spread_lookup(b, members, fm, KEY, never_matches=C.is_holder_patient(fm))
    out = spread_lookup(out, addresses, F.col("address_id"), KEY)
    member = F.coalesce(F.col("member_owner") != F.col("customer_id"), F.lit(False))
    address = F.coalesce(F.col("address_owner") != F.col("customer_id"), F.lit(False))
    return out.select(
        *KEY, "customer_id", member.alias("member_mismatch"), address.alias("address_mismatch")
    ).where(F.col("member_mismatch") | F.col("address_mismatch"))


def creator_kind_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings not marked as staff-created whose creator id names a staff user."""
    t = _tables(spark, tables_dir)
    staff = E.staff_names(t.manages, "created_by_name")
    b = distinct_bookings(t.bookings, ["booking_by", "booking_by_id"])
    named = b.join(staff, b["booking_by_id"] == staff["id"], "inner").drop(staff["id"])
    not_admin: Column = F.coalesce(F.lower(F.col("booking_by")) != C.ADMIN, F.lit(True))
    return named.where(not_admin).select(*KEY, "booking_by", "booking_by_id", "created_by_name")


def input_validation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Check every table against its promises; quarantine failing rows and pass the others on.

    Failing rows are written, with ``table_name`` and ``check_name`` in front,
    to ``<target>/quarantine/<table>``; the counts are read back from there.
    All other rows go unchanged to ``<target>/clean/<table>.parquet``, so
    ``<target>/clean`` can be given to any job in place of the raw tables.
    """
    from booking_analytics.operators.validation import check_counts, validate
    from booking_analytics.plans.publish import default_target
    from booking_analytics.sources.schemas import TABLE_SCHEMAS

    target = (target or default_target(spark, "input_validation")).rstrip("/")
    shared_dir(spark)
    t = _tables(spark, tables_dir)
    counts = None
    for table in TABLE_SCHEMAS:
        checked = validate(table, t.table(table))
        path = f"{target}/quarantine/{table}"
        checked.failed.write.mode("errorifexists").parquet(path)
        checked.clean.write.mode("errorifexists").parquet(f"{target}/clean/{table}.parquet")
        part = check_counts(table, spark.read.parquet(path))
        counts = part if counts is None else counts.unionByName(part)
    return counts


# Pincode problems, in the order they are tested.
PINCODE_MISSING = "missing"
PINCODE_INNER_SPACE = "inner_space"
PINCODE_FIVE_DIGITS = "five_digits"
PINCODE_OTHER = "other"


def pincode_problem(pincode: Column) -> Column:
    """Why a pincode is not six digits, or NULL when it is."""
    return (
        F.when(pincode.isNull() | (F.trim(pincode) == ""), F.lit(PINCODE_MISSING))
        .when(pincode.rlike(r"^[0-9]{6}$"), F.lit(None).cast("string"))
        .when(F.regexp_replace(pincode, " ", "").rlike(r"^[0-9]{6}$"), F.lit(PINCODE_INNER_SPACE))
        .when(pincode.rlike(r"^[0-9]{5}$"), F.lit(PINCODE_FIVE_DIGITS))
        .otherwise(F.lit(PINCODE_OTHER))
    )


def pincode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection addresses whose pincode is not six digits, with the bookings sent there.

    ``bookings`` counts distinct (source, id) bookings using the address; the
    booking side is counted per address id before the join, so a popular
    address is one row, not one per booking.
    """
    t = _tables(spark, tables_dir)
    bad = t.customer_addresses.select(
        F.col("id").alias("address_id"), "customer_id", "pincode", pincode_problem(F.col("pincode")).alias("problem")
    ).where(F.col("problem").isNotNull())
    used = (
        distinct_bookings(t.bookings.where(F.col("address_id").isNotNull()), ["address_id"])
        .groupBy("address_id")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    return bad.join(used, "address_id", "left").select(
        "address_id",
        "customer_id",
        "pincode",
        "problem",
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
    )


def status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by both sources, counted by the status of their history and of their live copy.

    A booking closed into history may still be open in the live table. Pairs
    such as cancelled and confirmed show bookings that were opened again.
    Case and surrounding spaces do not tell statuses apart.
    """
    t = _tables(spark, tables_dir)
    status = F.lower(F.trim("status"))
    copies = t.bookings.groupBy("id").agg(
        *(F.max(F.when(F.col("source") == source, F.struct(status.alias("status")))).alias(source) for source in ("history", "live"))
    )
    return (
        copies.where("history is not null and live is not null")
        .groupBy(F.col("history.status").alias("history_status"), F.col("live.status").alias("live_status"))
        .agg(F.count("*").alias("ids"))
    )


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose stored revenue differs from their amount less all discounts, for finance to correct.

    A missing discount counts as 0, and no expected revenue is below 0. Without
    an amount none is expected, so a stored revenue is then a difference too.
    """
    deductions = ["discount_amount", "promocode_discount_amount", "redeem_coin"]
    b = distinct_bookings(
        _tables(spark, tables_dir).bookings,
        ["booking_date", "lab_id", "total_paid_amount", "total_actual_amount", *deductions],
    )
    left = F.col("total_actual_amount")
    for name in deductions:
        left = left - F.coalesce(name, F.lit(0))
    expected = F.when(left.isNotNull(), F.greatest(left, F.lit(0))).cast("decimal(15,2)")
    return (
        b.select(*KEY, "booking_date", "lab_id", "total_paid_amount", expected.alias("expected_revenue"))
        .where(~F.col("total_paid_amount").eqNullSafe(F.col("expected_revenue")))
        .withColumn("difference", (F.col("total_paid_amount") - F.col("expected_revenue")).cast("decimal(16,2)"))
    )
