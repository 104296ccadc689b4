"""Defaults shared by the jobs.

``DEFAULT_RUN_DATE`` is the run date a catalog query uses when its caller
gives none: the date the bundled booking extracts were taken, so that the
two-day window holds bookings. A scheduled refresh passes today's date.
"""

from __future__ import annotations

import datetime

DEFAULT_RUN_DATE = datetime.date(2024, 6, 15)

__all__ = ["DEFAULT_RUN_DATE"]
