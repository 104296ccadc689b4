"""Publishing snapshots: exact cells, header first, atomic replacement."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from booking_analytics.sources import snapshot

HEADERS = ["Col A", "Col B"]
# Made-up cell values that are hard for CSV: padding, commas, quotes, newlines, Unicode, blanks.
CELLS = [
    ("  padded  ", 'say "hi", then\nleave'),
    ("", "नमस्ते 🙂"),
    ("x,y", ""),
    ("   ", "line1\r\nline2"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, "a string, b string")


def published_files(target, spark):
    run_id = snapshot.latest_marker(spark, target)["run_id"]
    return sorted(glob.glob(os.path.join(snapshot.snapshot_path(target, run_id), "*", "part-*.csv")))


def joined_lines(files):
    lines = []
    for path in files:
        with open(path, newline="", encoding="utf-8") as f:
            lines += list(csv.reader(f))
    return lines


def test_cells_survive_exactly(spark, scratch):
    target = os.path.join(scratch, "t")
    assert snapshot.publish(frame(spark, CELLS), target, HEADERS) == len(CELLS)
    back = snapshot.read_snapshot(spark, target, columns=["a", "b"], headers=HEADERS).collect()
    assert sorted(tuple(r) for r in back) == sorted(CELLS)


def test_another_csv_reader_sees_the_same_cells(spark, scratch):
    target = os.path.join(scratch, "t")
    snapshot.publish(frame(spark, CELLS), target, HEADERS)
    lines = joined_lines(published_files(target, spark))
    assert lines[0] == HEADERS
    assert sorted(tuple(r) for r in lines[1:]) == sorted(CELLS)


def test_parts_join_to_one_header_and_ordered_rows(spark, scratch):
    target = os.path.join(scratch, "t")
    rows = spark.range(0, 4000, 1, 8).select(F.format_string("%05d", 3999 - F.col("id")).alias("a"), F.lit("x").alias("b"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert snapshot.publish(rows.orderBy("a"), target, HEADERS) == 4000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = published_files(target, spark)
    assert len(files) > 2
    assert joined_lines(files) == [HEADERS] + [[f"{i:05d}", "x"] for i in range(4000)]


@pytest.mark.parametrize("shape", [lambda df: df.coalesce(1), lambda df: df.limit(3), lambda df: df.repartition(9), lambda df: df.where("false")])
def test_no_row_is_lost_however_the_frame_is_partitioned(spark, scratch, shape):
    target, rows = os.path.join(scratch, "t"), shape(frame(spark, CELLS)).persist()
    assert snapshot.publish(rows, target, HEADERS) == rows.count()
    back = snapshot.read_snapshot(spark, target, columns=["a", "b"], headers=HEADERS).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, rows.collect()))
    assert snapshot.read_header(spark, target) == HEADERS


def test_readers_follow_the_last_commit(spark, scratch):
    target = os.path.join(scratch, "t")
    early = snapshot.new_run_id()
    snapshot.publish(frame(spark, CELLS), target, HEADERS)
    rows = snapshot.write_snapshot(frame(spark, CELLS[:1]), target, early, HEADERS)
    snapshot.commit_snapshot(spark, target, early, rows)
    assert snapshot.read_snapshot(spark, target, headers=HEADERS).count() == 1


def test_empty_result_publishes_header_only(spark, scratch):
    target = os.path.join(scratch, "t")
    snapshot.publish(frame(spark, CELLS), target, HEADERS)
    assert snapshot.publish(frame(spark, []), target, HEADERS) == 0
    assert snapshot.read_snapshot(spark, target, headers=HEADERS).count() == 0
    assert snapshot.read_header(spark, target) == HEADERS


def test_rerun_replaces_earlier_rows(spark, scratch):
    target = os.path.join(scratch, "t")
    snapshot.publish(frame(spark, CELLS), target, HEADERS)
    snapshot.publish(frame(spark, CELLS[:1]), target, HEADERS)
    back = snapshot.read_snapshot(spark, target, columns=["a", "b"], headers=HEADERS).collect()
    assert [tuple(r) for r in back] == CELLS[:1]


def test_failed_write_keeps_previous_snapshot(spark, scratch):
    target = os.path.join(scratch, "t")
    snapshot.publish(frame(spark, CELLS), target, HEADERS)
    broken = frame(spark, CELLS).withColumn("a", F.raise_error(F.lit("write fails")))
    with pytest.raises(Exception):
        snapshot.publish(broken, target, HEADERS)
    back = snapshot.read_snapshot(spark, target, columns=["a", "b"], headers=HEADERS).collect()
    assert sorted(tuple(r) for r in back) == sorted(CELLS)


def test_no_snapshot_yet(spark, scratch):
    with pytest.raises(snapshot.NoSnapshot):
        snapshot.read_snapshot(spark, os.path.join(scratch, "never"))


def test_header_count_must_match(spark, scratch):
    with pytest.raises(ValueError):
        snapshot.publish(frame(spark, CELLS), os.path.join(scratch, "t"), ["only one"])
