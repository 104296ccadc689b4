"""End-to-end jobs and the per-column queries of the booking report."""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = (
    "booking_analytics.plans",
    "booking_analytics.sources",
    "booking_analytics.streaming",
)

#: Jobs that return the rows of another one, by a way of their own: read back from a snapshot, or streamed to the end.
SAME_ROWS = {
    "snapshot_roundtrip": "report_display",
}


def reference_sql(name: str) -> str:
    """Text of the DuckDB reference query of a job, kept beside its code as ``<name>.sql``.

    Each one states, in plain SQL over the raw tables, what the job returns; the
    tests compare the Spark job with it.
    """
    name = SAME_ROWS.get(name, name)
    for package in _SQL_PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    names = list(SAME_ROWS)
    for package in _SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
