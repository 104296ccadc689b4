"""Input checks: failing rows are quarantined with their check, others pass unchanged."""


from pyspark.sql import functions as F

from booking_analytics.operators.validation import check_counts, validate
from booking_analytics.plans.quality import input_validation
from booking_analytics.sources import schemas
from booking_analytics.sources.tables import BookingTables
from conftest import sf_dir


def counts(table, result):
    return {r["check_name"]: r["failed_rows"] for r in check_counts(table, result.failed).collect()}


def test_dimension_checks(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "x"), (2, "c")]
    result = validate("labs", spark.createDataFrame(rows, schemas.ID_NAME))
    assert counts("labs", result) == {"null_key": 1, "repeated_key": 2}
    clean = sorted(tuple(r) for r in result.clean.collect())
    assert clean == [(1, "a"), (2, "c")]


def test_clean_tables_have_zero_counts(spark):
    rows = [(1, "live", 5), (1, "live", 5)]
    result = validate("booking_tests", spark.createDataFrame(rows, schemas.BOOKING_TESTS))
    assert counts("booking_tests", result) == {"null_key": 0, "bad_source": 0}
    assert result.clean.count() == 2


def test_repeated_ids_lose_one_row_each_after_a_shuffle(spark):
    ids = spark.range(19_000).union(spark.range(1_000)).select("id", F.lit("x").alias("name"))
    result = validate("labs", ids.repartition(8))
    assert (result.failed.count(), result.clean.count()) == (1_000, 19_000)
    assert result.clean.select("id").distinct().count() == 19_000


def test_clean_rows_are_passed_on(spark, scratch):
    tables = BookingTables.from_parquet(spark, sf_dir("odd"))
    input_validation(spark, sf_dir("odd"), scratch)
    for name in schemas.TABLE_SCHEMAS:
        clean = BookingTables.from_parquet(spark, f"{scratch}/clean").table(name)
        failed = spark.read.parquet(f"{scratch}/quarantine/{name}")
        assert clean.exceptAll(tables.table(name)).isEmpty()
        assert tables.table(name).exceptAll(clean).count() <= failed.count()
