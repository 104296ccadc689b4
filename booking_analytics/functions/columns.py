"""Column expressions of the booking report.

Each function returns a Spark ``Column`` built only from built-in functions,
so it stays inside whole-stage code generation and runs wherever the rows are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 30

# Matching of the creator kind; booking_by is lower-cased but not trimmed.
CUSTOMER, LAB, ADMIN = "customer", "lab", "admin"

# Channel names given by the attribution rules when no promotion applies.
ORGANIC_LEAD = "Organic Lead"
LAB_LEAD = "Lab Lead"
LAB_LEAD_BY_ADMIN = "Lab Lead by Admin"
ORGANIC_LEAD_BY_ADMIN = "Organic Lead by Admin"


def as_date(value: datetime.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.date.fromisoformat(value)
    return F.lit(value)


def clock_label(minutes: Column) -> Column:
    """``HH:MM`` for a count of minutes; the hour may pass 23 (24:00)."""
    return F.concat(
        F.lpad(F.floor(minutes / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(minutes, F.lit(60)).cast("string"), 2, "0"),
    )


def slot(seconds: Column, minutes: int = SLOT_MINUTES) -> Column:
    """Slot label ``HH:MM - HH:MM`` of a time of day given in seconds.

    The start is the time rounded down to the slot size; the end is the start
    plus one slot and does not wrap at midnight, so 23:45 gives ``23:30 - 24:00``.
    NULL gives NULL.
    """
    start = F.floor(seconds / (minutes * 60)) * minutes
    return F.concat(clock_label(start), F.lit(" - "), clock_label(start + minutes))


def full_name(first: Column, last: Column) -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``; negative when ``born`` is later.

    Calendar fields alone decide, so the session time zone has no influence.
    """
    first, last = F.least(born, on), F.greatest(born, on)
    before_birthday = F.month(last) * 100 + F.day(last) < F.month(first) * 100 + F.day(first)
    years = F.year(last) - F.year(first) - before_birthday.cast("int")
    return F.when(born.isNotNull() & on.isNotNull(), F.when(born <= on, years).otherwise(-years)).cast("bigint")


def is_holder_patient(family_member_id: Column) -> Column:
    """The account holder is the patient only when the member id is exactly 0."""
    return family_member_id == F.lit(0)


def patient_value(family_member_id: Column, holder: Column, relative: Column) -> Column:
    """The holder's value when the booking is for the holder, else the relative's."""
    return F.when(is_holder_patient(family_member_id), holder).otherwise(relative)


def net_lab_price(actual: Column, discount: Column) -> Column:
    """Actual amount less the lab discount, exact in decimal; NULL if either is NULL."""
    return actual - discount


def channel(
    booking_by: Column,
    total_commission: Column,
    fixed_commission: Column,
    category_id: Column,
    category_name: Column,
) -> Column:
    """Marketing channel: the first rule that applies when no promotion category
    is set, otherwise the category's name (NULL when the category dangles)."""
    by = F.lower(booking_by)
    no_category = category_id.isNull()
    equal = (total_commission == fixed_commission) & total_commission.isNotNull() & (
        fixed_commission.isNotNull()
    )
    return (
        F.when(no_category & (by == CUSTOMER), F.lit(ORGANIC_LEAD))
        .when(no_category & (by == LAB) & equal, F.lit(LAB_LEAD))
        .when(no_category & (by == ADMIN) & equal, F.lit(LAB_LEAD_BY_ADMIN))
        .when(no_category & (by == ADMIN), F.lit(ORGANIC_LEAD_BY_ADMIN))
        .otherwise(category_name)
    )


def test_name(title: Column, master_name: Column) -> Column:
    """The lab's own title, or the master test's name when the title is NULL."""
    return F.coalesce(title, master_name)


def test_type(title: Column, lab_type: Column, master_type: Column) -> Column:
    """The lab's type when the title is set (even if the type is NULL), else the master's."""
    return F.when(title.isNull(), master_type).otherwise(lab_type)


def code_key(code: Column) -> Column:
    """Case-folded promotion code used for matching; spaces are kept."""
    return F.lower(code)
