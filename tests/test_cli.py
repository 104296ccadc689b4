"""The refresh command, run as a scheduler would: its own process and Spark session."""

import csv
import glob
import json
import os
import subprocess
import sys

from booking_analytics.sources.snapshot import DISPLAY_HEADERS

from conftest import sf_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_refresh_command_publishes_a_snapshot(scratch):
    target = os.path.join(scratch, "published")
    out = subprocess.run(
        [sys.executable, "-m", "booking_analytics.cli", "refresh", "--tables", sf_dir("sf0.01"),
         "--target", target, "--as-of", "2024-06-15", "--master", "local[2]"],
        cwd=ROOT, capture_output=True, text=True, timeout=600, check=True,
    )
    result = json.loads(out.stdout.strip().splitlines()[-1])
    assert result["as_of"] == "2024-06-15" and result["rows_written"] > 0
    parts = sorted(glob.glob(os.path.join(target, "snapshots", "*", "*", "part-*.csv")))
    lines = []
    for part in parts:
        with open(part, newline="", encoding="utf-8") as f:
            lines += csv.reader(f)
    assert lines[0] == DISPLAY_HEADERS
    dates = [row[1] for row in lines[1:]]
    assert len(dates) == result["rows_written"]
    assert dates == sorted(dates), "parts read in name order give the publication order"
    assert len(glob.glob(os.path.join(target, "_published", "*"))) == 1
