"""Stretches of text that repeat with a fixed period, such as a phrase said over and over.

A run is a stretch of words in which every word equals the one a period later,
at least ``REPEATS`` times over. Runs are found with a dictionary of basic
factors: for each power of two, equal factors (sequences of so many words) get
equal numbers, made of the numbers of their two halves. In a run of period q,
every factor of q to 2q words comes again exactly q words later, so its
occurrences form an arithmetic progression, and neighbouring places have the
same distance to their successors. Such a stretch of places, extended by the
last factor, is the whole run, and each run is found at one length only.

A factor can occur twice only if both its halves do. Few sequences of ordinary
text come again, so few places are left after the first lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booking_analytics.llm.words import Words, slices, split

#: How often a run holds its period at least, and its least number of words.
REPEATS, LEAST_WORDS = 4, 6
_FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts of word numbers, by start and period.

    Text ``i`` is ``codes[starts[i]:starts[i + 1]]``; no run reaches over its end.
    """
    longest = int(np.diff(starts).max(initial=0))
    places, size, found = np.arange(len(codes)), 1, [np.zeros((3, 0), np.int64)]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    # A factor's key: that of its halves' numbers. Single words are numbered for each text, so texts share no factor.
    keys = text * (int(codes.max(initial=0)) + 1) + codes
    while len(places) and REPEATS * size < 2 * longest:
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order]) == 0
        # Distance to the next equal factor, 0 for the last one.
        ahead = np.zeros(len(places), np.int64)
        ahead[order[:-1]] = np.where(same, np.diff(places[order]), 0)
        again = np.zeros(len(places), bool)
        again[order] = np.append(same, False) | np.append(False, same)
        due = np.flatnonzero((2 * ahead > size) & (ahead <= size))
        if len(due):
            first = np.append(True, (np.diff(places[due]) != 1) | (np.diff(ahead[due]) != 0))
            head = due[first]
            count = np.diff(np.append(np.flatnonzero(first), len(due)))
            found.append(np.stack([places[head], count - 1 + size + ahead[head], ahead[head]]))
        names = np.full(len(codes), -1)
        names[places[order]] = np.where(again[order], np.cumsum(np.append(True, ~same)), -1)
        places = places[again & (places + size < len(codes))]
        places = places[names[places + size] >= 0]
        keys = names[places] * (len(codes) + 1) + names[places + size]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    long = length >= np.maximum(LEAST_WORDS, REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse(words: Words) -> pa.StructArray:
    """The runs of each text, and its words joined by one space, of each run only the first period."""
    start, length, period = find_runs(words.codes, words.starts)
    dropped = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[words.starts]
    left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.types.take(pa.array(words.codes[kept])))
    first = np.searchsorted(start, words.starts)
    own = words.starts[np.searchsorted(words.starts, start, side="right") - 1]
    runs = pa.StructArray.from_arrays([pa.array(start - own), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs), pc.binary_join(left, " ")], ["runs", "collapsed"])


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``periodic``: a struct of ``runs`` and ``collapsed``.

    ``runs`` are the text's runs by start and period, in words between ASCII white
    space and numbered from 0. ``collapsed`` is the text without the words that a
    run repeats, those left joined by one space. NULL and blank texts have no
    runs and collapse to an empty text. Rows may repeat; an input column named
    ``periodic`` is replaced.
    """

    @F.arrow_udf(_FOUND)
    def searched(texts: pa.Array) -> pa.Array:
        parts = [collapse(split(part, ascii_only=True)) for part in slices(texts)]
        return pa.concat_arrays(parts or [collapse(split(pa.array([], pa.string()), ascii_only=True))])

    return docs.withColumn("periodic", searched(F.col(text_col)))


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``with_runs`` finds in each row, in short: counts, the run that repeats most often, and checksums.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length by period, rounded down) describe the run with the greatest exponent,
    the first of several; all are NULL without a run. ``runs_sha256`` is taken of
    one line ``start,length,period`` for each run.
    """
    found = with_runs(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).select("doc_id", "periodic.*")
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
