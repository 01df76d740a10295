"""Charges for busy time, compared with a walk through all times at which the number of running queries changes."""

import datetime as dt
import os
from collections import defaultdict
from fractions import Fraction

import pytest

from profile_lake.plans.charges import busy_time_charges, running_time_chargeback
from tests.reading import profiles

DAY = dt.timedelta(days=1)


def midnights(start, end):
    day = dt.datetime.combine(start.date(), dt.time()) + DAY
    while day < end:
        yield day
        day += DAY


def charges(runs):
    """(running, charged) milliseconds by user and day, for runs of (user, start, end)."""
    runs = [run for run in runs if run[1] and run[2] and run[1] < run[2]]
    cuts = sorted({t for _, start, end in runs for t in (start, end, *midnights(start, end))})
    found = defaultdict(lambda: [Fraction(0), Fraction(0)])
    for begin, stop in zip(cuts, cuts[1:]):
        users = [user for user, start, end in runs if start <= begin and stop <= end]
        millis = Fraction((stop - begin) // dt.timedelta(microseconds=1), 1000)
        for user in users:
            sums = found[user, begin.date()]
            sums[0] += millis
            sums[1] += millis / len(users)
    return {key: pytest.approx([float(a), float(b)], abs=1e-3) for key, (a, b) in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_logged_queries(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = charges([(p["user_id"], p["start"], p["end"]) for p in profiles(root)])
    rows = running_time_chargeback(spark, root).collect()
    assert len(rows) == len(want) and {(r.user_id, r.day): [r.running_ms, r.charged_ms] for r in rows} == want
    assert all(0 < r.charged_ms <= r.running_ms for r in rows)


def test_overlaps_midnights_and_odd_times(spark):
    def at(day, hour, micro=0):
        return dt.datetime(2025, 3, day, hour, 0, 0, micro)

    runs = [
        ("a", at(1, 22), at(4, 1)), ("a", at(1, 23), at(2, 0)), ("A", at(2, 0), at(2, 0, 1)), (None, at(2, 5), at(2, 6)),
        (None, at(2, 5), at(2, 6)), ("b", at(3, 2), at(3, 2)), ("b", at(3, 2), at(3, 1)), ("b", None, at(3, 1)),
        ("b", at(3, 1), None), ("c", dt.datetime(1969, 12, 30, 23), dt.datetime(1970, 1, 1, 1)),
    ]
    columns = "concat(start, 'Z')::timestamp start_time_parsed", "concat(end, 'Z')::timestamp end_time_parsed"
    texts = [(user, *[t and t.isoformat(" ") for t in times]) for user, *times in runs]
    table = spark.createDataFrame(texts, "user_id string, start string, end string").selectExpr("user_id", *columns)
    rows = busy_time_charges(table).collect()
    assert {(r.user_id, r.day): [r.running_ms, r.charged_ms] for r in rows} == charges(runs)
    assert busy_time_charges(table.limit(0)).count() == 0
