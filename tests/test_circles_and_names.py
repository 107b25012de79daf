"""Circles of mutual reach and likely double registrations, compared with plain searches."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from rapport.plans import reach, registrations

LISTINGS = "person_id long, my_friend long"


def reached(start, following):
    found, todo = {start}, [start]
    while todo:
        for other in following.get(todo.pop(), ()):
            if other not in found:
                found.add(other)
                todo.append(other)
    return found


def plain_circles(listings):
    forward, back, circle = {}, {}, {}
    for a, b in listings:
        forward.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    for person in sorted({p for row in listings for p in row}):
        if person not in circle:
            for member in reached(person, forward) & reached(person, back):
                circle[member] = person
    sizes = {name: list(circle.values()).count(name) for name in set(circle.values())}
    return {(person, name, sizes[name]) for person, name in circle.items()}


def made_up_listings(seed):
    """Random listings, two rings joined one way, a chain, a self-listing and repeats."""
    pick = random.Random(seed)
    rows = [(pick.randrange(40), pick.randrange(40)) for _ in range(45)]
    rows += [(100 + i, 100 + (i + 1) % 7) for i in range(7)] + [(200 + i, 200 + (i + 1) % 5) for i in range(5)] + [(103, 202)]
    rows += [(300 + i, 301 + i) for i in range(12)] + [(400, 400)]
    return rows + rows[:9]


@pytest.mark.parametrize("seed", [1, 2])
def test_circles(spark, seed):
    listings = made_up_listings(seed)
    expected = plain_circles(listings)
    assert set(map(tuple, reach.mutual_reach_circles(spark.createDataFrame(listings, LISTINGS)).collect())) == expected
    reverse = spark.createDataFrame([(b, a) for a, b in listings], LISTINGS)
    assert set(map(tuple, reach.mutual_reach_circles(reverse).collect())) == expected


def test_circles_of_sample(spark, tables_root):
    rows = pq.read_table(f"{tables_root}/friendships.parquet", columns=["person_id", "my_friend"]).to_pylist()
    listings = [tuple(row.values()) for row in rows]
    got = reach.mutual_reach_circles(spark.read.parquet(f"{tables_root}/friendships.parquet")).collect()
    assert set(map(tuple, got)) == plain_circles(listings) and len(got) == len(set(got))


def one_slip(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return len(differ) == 1 or swapped
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(rows):
    names = {(person, name.strip(" ").lower()) for person, name in rows if name and name.strip(" ")}
    group = {person: person for person, _ in names}

    def find(person):
        while group[person] != person:
            person = group[person]
        return person

    for a, x in names:
        for b, y in names:
            if a < b and one_slip(x, y):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    found = {person: find(person) for person in group}
    sizes = {name: list(found.values()).count(name) for name in set(found.values())}
    return {(person, name, sizes[name]) for person, name in found.items() if sizes[name] > 1}


def test_double_registrations(spark):
    """Invented names with slips, very long ones, single letters, and people with several names."""
    pick = random.Random(6)
    base = ["".join(pick.choice("abñ 漢c") for _ in range(pick.randint(2, 9))) for _ in range(90)]
    rows = [(i, pick.choice([name, name.upper(), f" {name} "])) for i, name in enumerate(base)]
    for i, name in enumerate(base[:40]):
        at = pick.randrange(len(name))
        slips = [name[:at] + name[at + 1 :], name[:at] + "z" + name[at:], name[:at] + "z" + name[at + 1 :], name[:at] + name[at : at + 2][::-1] + name[at + 2 :]]
        rows.append((200 + i, pick.choice(slips)))
    rows += [(300, "x"), (301, "Y"), (302, ""), (303, None), (304, "  "), (305, "long" * 120), (306, "long" * 119 + "lonk"), (307, "abcdef"), (307, "uvwxyz")]
    rows += [(308, "abcdeg"), (309, "uvwxy"), (310, "bcdefa"), (311, "Nobody Else"), (311, "nobody else")]
    got = registrations.likely_double_registrations(spark.createDataFrame(rows, "person_id long, name string")).collect()
    assert set(map(tuple, got)) == plain_groups(rows) and len(got) == len(set(got))


def test_slips_among_few_letters(spark):
    """Invented names of few letters, with runs of equal ones: small sets apart from each other, so that single links count."""
    pick = random.Random(3)
    rows = []
    for mark in range(150):
        names = {"".join(pick.choice("abc") for _ in range(pick.randint(1, 6))) for _ in range(4)}
        rows += [(len(rows) + i, chr(0x4E00 + mark) * 3 + name) for i, name in enumerate(sorted(names))]
    rows.append((None, rows[0][1] + "x"))
    got = registrations.likely_double_registrations(spark.createDataFrame(rows, "person_id long, name string")).collect()
    assert set(map(tuple, got)) == plain_groups(rows[:-1])


def test_name_travels_once_for_each_character(spark):
    owners = spark.createDataFrame([("anna", 1), ("nana", 2)], "name string, owner long")
    plan = registrations.near_name_links(owners)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.partition("Exchange")[2].count("Generate") == 1  # one row for each place, not several


def test_double_registrations_of_sample(spark, tables_root):
    path = f"{tables_root}/profiles.parquet"
    rows = [(r["person_id"], r["name"]) for r in pq.read_table(path, columns=["person_id", "name"]).to_pylist()]
    got = registrations.likely_double_registrations(spark.read.parquet(path)).collect()
    assert set(map(tuple, got)) == plain_groups(rows)
