"""Accounts that probably belong to one person, despite typing errors in their names.

Two accounts are linked when their names differ by one character at most and
their date of birth or phone is the same. Names are not compared with each
other. Each is written once for every character it could lose, and these
shortened names meet by equality:

* a name equal to another's shortened form lacks one of its characters;
* two names that are the same once both lose the character at one position
  differ in that character alone.

Most shortened names meet no other. The places where one does are found from the
distinct names first, and accounts are compared at these only. The work thus grows
with the length of the names, also where a third of all accounts share a
placeholder phone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booking_analytics.operators.components import connected_components
from booking_analytics.sources.work_tables import saved

#: Date of birth that stands for an unknown one.
UNKNOWN_BIRTH = datetime.date(1900, 1, 1)
PHONE_DIGITS = 10


def account_identities(accounts: DataFrame) -> DataFrame:
    """``(account, name, shared)``: a row for the date of birth and one for the phone of each account that has them.

    ``name`` is the full name in lower case with single spaces. ``shared`` is the
    phone as a number, or the date as a negative one. Accounts without a first or
    last name have no row.
    """
    name = F.trim(F.regexp_replace(F.lower(F.concat("first_name", F.lit(" "), "last_name")), " +", " "))
    digits = F.regexp_replace("mobile_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)).cast("bigint"))
    birth = F.when(F.col("dob") != F.lit(UNKNOWN_BIRTH), F.unix_date("dob").cast("bigint") - 10**PHONE_DIGITS)
    shared = F.explode(F.array(birth, phone))
    return accounts.select("account", name.alias("name"), shared.alias("shared")).where("account is not null and name is not null and shared is not null")


def _shortened() -> Column:
    """``name`` without its character at ``place``."""
    return F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)"))


def meeting_places(names: DataFrame) -> DataFrame:
    """``(name, place)``: where a name of ``names`` can lose a character to meet another.

    It then equals a whole name, or a name that lost its character at the same place.
    """
    lost = names.select("name").distinct().withColumn("place", F.explode(F.sequence(F.lit(0), F.length("name"))))
    # At place 0 nothing is lost. The lost character is enough to restore the name.
    form = F.when(F.col("place") == 0, F.col("name")).otherwise(_shortened())
    forms = lost.select(form.alias("form"), "place", F.expr("substring(name, place, 1)").alias("lost"))
    alike = Window.partitionBy("form").orderBy("place")
    meets = (F.first("place").over(alike) == 0) | F.lag("place").over(alike).eqNullSafe(F.col("place")) | F.lead("place").over(alike).eqNullSafe(F.col("place"))
    name = F.concat(F.expr("substring(form, 1, place - 1)"), "lost", F.expr("substring(form, place)"))
    return forms.withColumn("meets", meets).where("meets and place > 0").select(name.alias("name"), "place")


def account_links(identities: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that hold together all accounts which :func:`account_identities` makes alike."""
    # Accounts with one name and one date of birth or phone are linked through the first of them.
    people = saved(identities.groupBy("shared", "name").agg(F.min("account").alias("first")), "account-names")
    equal = identities.join(people, ["shared", "name"]).select(F.col("account").alias("a"), F.col("first").alias("b"))
    lost = people.join(saved(meeting_places(people), "meeting-places"), "name")
    shortened = lost.select("shared", "place", _shortened().alias("name"), F.col("first").alias("a"))
    missing = shortened.join(people, ["shared", "name"]).select("a", F.col("first").alias("b"))
    # Names that differ at one place only: no more than there are characters to put there.
    alike = shortened.groupBy("shared", "place", "name").agg(F.min("a").alias("b"), F.collect_list("a").alias("all")).where(F.size("all") > 1)
    replaced = alike.select(F.explode("all").alias("a"), "b")
    return equal.unionByName(missing).unionByName(replaced).where("a <> b")


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """``accounts``: the names of two or more accounts that probably belong to one person, one row per group.

    ``accounts`` needs ``account`` (text), ``first_name``, ``last_name``, ``dob``
    and ``mobile_number``; other columns are ignored. Accounts are in one group if
    they are linked directly or through others. Repeated rows count once, rows
    without an account name not at all, and an empty table has no groups.
    """
    identities = saved(account_identities(accounts), "account-identities")
    members = connected_components(account_links(identities))
    return members.groupBy("component").agg(F.sort_array(F.collect_list("node")).alias("accounts")).select("accounts")
