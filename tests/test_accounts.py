"""Duplicate accounts against a comparison of all pairs."""

import datetime
import random
from itertools import combinations

from booking_analytics.operators.accounts import duplicate_accounts, meeting_places

SCHEMA = "account string, first_name string, last_name string, dob date, mobile_number string, name string"


def one_apart(a: str, b: str) -> bool:
    """Whether the names are equal or differ by one inserted, missing or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups_by_pairs(rows) -> set:
    """Groups of ``(account, first, last, dob, mobile)`` rows, each pair compared."""
    people = {}
    for account, first, last, dob, mobile, *_ in rows:
        if account is not None and first is not None and last is not None:
            digits = "".join(c for c in mobile or "" if c in "0123456789")
            name = " ".join(part for part in f"{first} {last}".lower().split(" ") if part)
            people[account] = name, None if dob == datetime.date(1900, 1, 1) else dob, digits[-10:] if len(digits) >= 10 else None
    group = {account: {account} for account in people}
    for at in (1, 2):
        same = {}
        for account, values in people.items():
            if values[at] is not None:
                same.setdefault(values[at], []).append(account)
        for accounts in same.values():
            for a, b in combinations(accounts, 2):
                if group[a] is not group[b] and one_apart(people[a][0], people[b][0]):
                    group[a] |= group[b]
                    for member in group[b]:
                        group[member] = group[a]
    return {tuple(sorted(members)) for members in group.values() if len(members) > 1}


def found(df) -> list:
    return sorted(tuple(r.accounts) for r in df.collect())


def test_groups_equal_those_of_all_pairs(spark):
    # Names and phones made up for the test: few letters, so that many lie one character apart.
    draw = random.Random(7)
    letters = ["a", "B", "é", "अ", " ", "😀"]
    rows = []
    for i in range(400):
        first, last = ("".join(draw.choices(letters, k=draw.randint(0, 5))) for _ in range(2))
        dob = draw.choice([None, datetime.date(1900, 1, 1), *(datetime.date(1980, 1, d) for d in range(1, 29))])
        mobile = draw.choice([None, "12345", f"+91 98765432{draw.randint(10, 40)}", f"098765432{draw.randint(10, 40)}"])
        rows.append((str(i), draw.choice([first, first, first, None]), last, dob, mobile, "other"))
    rows += rows[:20] + [(None, "a", "b", datetime.date(1980, 1, 1), None, None)]
    groups = groups_by_pairs(rows)
    assert len(groups) > 10 and found(duplicate_accounts(spark.createDataFrame(rows, SCHEMA))) == sorted(groups)


def test_two_errors_need_an_account_between(spark):
    born = datetime.date(1990, 5, 17)
    # Made up for the test.
    rows = [("1", "Anna", "Lind", born, None, None), ("2", "Ana", "Lin", born, None, None), ("3", "x" * 5_000, "y", born, None, None)]
    assert found(duplicate_accounts(spark.createDataFrame(rows, SCHEMA))) == []
    rows.append(("10", " ANA", "Lind ", born, None, None))
    assert found(duplicate_accounts(spark.createDataFrame(rows, SCHEMA))) == [("1", "10", "2")]


def test_no_accounts_have_no_groups(spark):
    assert found(duplicate_accounts(spark.createDataFrame([], SCHEMA))) == []


def test_names_are_shortened_only_where_they_meet_another(spark):
    # Made up for the test: one name lacks a character of another, two differ in one, and two meet by losing different ones.
    names = spark.createDataFrame([(x,) for x in ("anna lind", "ana lind", "ravi", "rami", "abc", "bcd", "", "x", "anna lind")], "name string")
    assert sorted(map(tuple, meeting_places(names).collect())) == [("anna lind", 2), ("anna lind", 3), ("rami", 3), ("ravi", 3), ("x", 1)]
