"""The report archive and the trips of vehicles without an id, against brute force."""

import os
from collections import defaultdict
from fractions import Fraction

import pytest

from roadwatch.plans.archive import LATEST_REPORTS_SQL, load_lines, read_archive
from roadwatch.plans.feed import VALID_LINES_CTE
from roadwatch.plans.shared_id import unregistered_vehicle_trips
from roadwatch.sources.tables import lines_in, reports_in
from tests.conftest import bag, duck, reports_df


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1, 0]])
def test_archive_is_the_same_in_any_order_of_loads(spark, tables, scratch, order):
    lines = lines_in(spark, tables)
    for part in order:
        load_lines(lines.where(f"floor(batch_no / 10) % 3 = {part}"), f"{scratch}/archive")
    got = read_archive(spark, f"{scratch}/archive")
    expected = duck(tables).execute(f"WITH {VALID_LINES_CTE} {LATEST_REPORTS_SQL}").fetchall()
    assert bag(got.collect()) == bag(expected)


def brute_trips(rows):
    nodes = sorted({(r[3], r[5], r[0], r[7], r[2]) for r in rows if r[1] == 0}, key=lambda n: (*n[:4], n[4] is not None, n[4] or 0))
    order = lambda n: (n[2], n[3], n[4] is not None, n[4] or 0)
    after, before = defaultdict(list), defaultdict(list)
    for a in nodes:
        for b in nodes:
            if a[:2] == b[:2] and 0 < b[2] - a[2] <= 31 and b[4] is not None:
                off = abs(b[3] - a[3] - (1 if a[1] == 0 else -1) * Fraction(44704, 100000) * b[4] * (b[2] - a[2]))
                if off <= 100:
                    after[a].append((off, order(b), b))
                    before[b].append((off, order(a), a))
    follows = {a: min(c)[2] for a, c in after.items()}
    follows = {a: b for a, b in follows.items() if min(before[b])[2] == a}
    for first in set(nodes) - set(follows.values()):
        last, n = first, 1
        while last in follows:
            last, n = follows[last], n + 1
        yield first[0], first[1], first[2], first[3], last[2], last[3], n


def test_trips_of_the_shared_id(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in reports_in(spark, tables).where("vid = 0").collect()]
    # Made-up reports: a fast one, a null speed, and two equally good successors.
    rows += [(20000, 0, 250, 0, 1, 0, 3, 16000), (20031, 0, 250, 0, 1, 0, 3, 19464), (20040, 0, None, 0, 1, 0, 3, 19500), (20050, 0, 0, 0, 1, 0, 3, 19500), (20050, 0, 0, 0, 1, 0, 3, 19500), (20060, 0, 0, 0, 2, 0, 3, 19500)]
    got = bag(unregistered_vehicle_trips(reports_df(spark, rows)).collect())
    assert got == bag(brute_trips(rows)) and max(r[-1] for r in got) > 3
