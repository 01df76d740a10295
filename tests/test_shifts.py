"""Reports on run times, gaps, lineage and families, compared with plain computations over the same tables."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from statistics import median

import pytest

from profile_lake.operators.quantiles import middle_values
from profile_lake.plans import coordinators, durations, families
from tests.reading import profiles, shape


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def millis(p):
    return None if p["start"] is None or p["end"] is None else (p["end"] - p["start"]) / dt.timedelta(microseconds=1) / 1000


def test_middle_values(spark):
    groups = {
        "one": [7], "two": [3, 9], "ties": [5] * 1000 + [6] * 1000, "wide": [-(10**12), -1, 0, 1, 2**52],
        "hot": [i * i for i in range(5001)], "signs": list(range(-300, 200)),
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [("one", None), ("none", None)]
    found = {r.name: (r.n, r.lower, r.upper) for r in middle_values(spark.createDataFrame(rows, "name string, v long"), ["name"], "v").collect()}
    want = {name: sorted(values) for name, values in groups.items()}
    assert found == {name: (len(v), v[(len(v) - 1) // 2], v[len(v) // 2]) for name, v in want.items()}


def test_statement_slowdowns(spark, root):
    runs = [(shape(p["sql_statement"]), p["start"].date(), millis(p)) for p in profiles(root)
            if p["sql_statement"] is not None and not p["failed"] and millis(p) is not None]
    recent = max(day for _, day, _ in runs) - dt.timedelta(days=6)
    periods = defaultdict(lambda: ([], []))
    for name, day, duration in runs:
        periods[name][day >= recent].append(duration)
    for min_runs in (1, 5):
        want = {
            name: (len(a), len(b), median(a), median(b), median(b) / median(a) if median(a) else None)
            for name, (a, b) in periods.items() if min(len(a), len(b)) >= min_runs
        }
        found = {r[0]: tuple(r)[1:] for r in durations.statement_slowdowns(spark, root, min_runs).collect()}
        assert found.keys() == want.keys()
        for name, row in want.items():
            assert found[name] == pytest.approx(row)


def rank_is_near(value, ordered, q):
    n = len(ordered)
    allowed = range(math.ceil((q - 0.002) * n), math.ceil((q + 0.002) * n) + 1)
    return value in {ordered[min(max(rank, 1), n) - 1] for rank in allowed}


def pool_of(info):
    options = (option.split("=", 1) for option in (info.get("Query Options (set by configuration)") or "").split(",") if "=" in option)
    named = [value.strip(" ") for name, value in options if name.strip(" ") == "REQUEST_POOL"]
    return (named[-1] or None) if named else None


def test_query_latency_by_pool(spark, root):
    pools = defaultdict(list)
    for p in profiles(root, "pool_lines"):
        pools[pool_of(p["info"])].append(millis(p))
    rows = durations.query_latency_by_pool(spark, root).collect()
    assert len(rows) == len(pools)
    for r in rows:
        timed = sorted(d for d in pools[r.pool] if d is not None)
        assert (r.queries, r.timed) == (len(pools[r.pool]), len(timed))
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert rank_is_near(value, timed, q) if timed else value is None


def test_percentile_ranks_within_a_hot_pool(spark):
    # A pool with nine of ten queries and very uneven run times, dealt over many partitions.
    start = "timestamp_seconds(1700000000)"
    hot = spark.range(200_000, numPartitions=32).selectExpr(
        "if(id % 10 = 0, concat('small', id % 7), 'hot') AS pool", f"{start} AS start_time_parsed",
        "if(id % 50 = 3, null, timestamp_micros(1700000000000000 + 1000 * cast(pow(id * 7919 % 200003, 3) / 1e9 AS long))) AS end_time_parsed",
    )
    values = defaultdict(list)
    for r in durations.with_duration(hot).collect():
        values[r.pool].append(r.duration_ms)
    for r in durations.pool_latency(hot).collect():
        timed = sorted(d for d in values[r.pool] if d is not None)
        assert (r.queries, r.timed) == (len(values[r.pool]), len(timed))
        assert all(rank_is_near(v, timed, q) for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)))


def test_coordinator_log_gaps(spark, root):
    logged = [
        (p["info"]["Coordinator"], int(p["logged"])) for p in profiles(root)
        if re.fullmatch("[0-9]+", p["logged"]) and p["info"].get("Coordinator") is not None
    ]
    times = [t for _, t in logged]
    for hours in (1, 6):
        want = set()
        for name in {name for name, _ in logged}:
            own = sorted({min(times), max(times)} | {t for n, t in logged if n == name})
            for a, b in zip(own, own[1:]):
                others = sum(a < t < b and n != name for n, t in logged)
                if b - a > hours * 3_600_000 and others:
                    want.add((name, a, b, others))
        found = coordinators.coordinator_log_gaps(spark, root, hours).selectExpr(
            "coordinator", "unix_millis(gap_start)", "unix_millis(gap_end)", "logged_by_others"
        ).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def fewest_hops(feeds):
    """By breadth-first search from each table."""
    sources = defaultdict(set)
    for table, source in feeds:
        sources[table].add(source)
    found = {}
    for table in sources:
        latest, hops = sources[table], 1
        while latest:
            found |= {(table, source): hops for source in latest}
            latest = {s for at in latest for s in sources.get(at, ()) if (table, s) not in found}
            hops += 1
    return found


KEYWORDS = "FROM JOIN INTO TABLE OVERWRITE STATS METADATA REFRESH PARTITIONS FORMATTED".split()


def feeds_of(statement):
    """Tables that a statement writes and reads, word by word."""
    text = re.sub(r"""'(?:[^']|'')*'|"(?:[^"]|"")*"|/\*.*?\*/|--[^\n]*""", " ", statement, flags=re.S)
    words = re.findall(r"\w+(?:\.\w+)?|\S", text)
    named = {"to": set(), "from": set()}
    for i, word in enumerate(words):
        after = [w for w in words[i + 1 : i + 6]]
        while after[:2] and [w.upper() for w in after[:2]] == ["IF", "EXISTS"] or [w.upper() for w in after[:3]] == ["IF", "NOT", "EXISTS"]:
            after = after[after.index(next(w for w in after if w.upper() == "EXISTS")) + 1 :]
        kind = {"INTO": "to", "OVERWRITE": "to", "TABLE": "to", "FROM": "from", "JOIN": "from"}.get(word.upper())
        if kind and after and re.match(r"\w", after[0]) and after[0].upper() not in KEYWORDS:
            named[kind].add(after[0].lower())
    return {(t, s) for t in named["to"] for s in named["from"]}


def similarity(a, b):
    a, b = set(a.split(" ")), set(b.split(" "))
    return len(a & b) / len(a | b)


def test_statement_family_drift(spark, root):
    weekly = Counter()
    for p in profiles(root):
        if p["sql_statement"] is not None and p["start"] is not None:
            day = p["start"].date()
            weekly[shape(p["sql_statement"]), day - dt.timedelta(days=day.weekday())] += 1
    shapes = Counter()
    for (name, _), n in weekly.items():
        shapes[name] += n
    rows = families.statement_family_drift(spark, root).collect()
    examples = sorted({r.family for r in rows})
    assert len(examples) == min(20, len(shapes)) and set(examples) <= set(shapes)
    family = {name: max(examples, key=lambda e: (similarity(name, e), [-ord(c) for c in e])) for name in shapes}
    want = Counter({(e, week): 0 for e in examples for week in {week for _, week in weekly}})
    for (name, week), n in weekly.items():
        want[family[name], week] += n
    assert {(r.family, r.week_start): r.queries for r in rows} == dict(want)
    for week in {week for _, week in weekly}:
        assert sum(r.share for r in rows if r.week_start == week) == pytest.approx(1)

    best = dict.fromkeys(shapes, 0.0)
    for _ in examples:
        added = max(shapes, key=lambda e: sum(n * max(0, similarity(s, e) - best[s]) for s, n in shapes.items()))
        best = {s: max(old, similarity(s, added)) for s, old in best.items()}
    reached = sum(n * similarity(s, family[s]) for s, n in shapes.items())
    assert reached >= 0.95 * sum(n * best[s] for s, n in shapes.items())
