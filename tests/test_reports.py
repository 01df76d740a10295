"""Reports compared with brute-force computations over the same tables."""

import datetime as dt
import os
import re
from collections import Counter

import pandas as pd
import pytest

from profile_lake.plans import activity, durations, statements, texts
from tests import brute


def _visible_lines(root):
    df = pd.read_parquet(os.path.join(root, "profile_lines.parquet"))
    base = df.file_path.str.rsplit("/", n=1).str[-1]
    return df[~base.str.match(r"^[._]")]


def _parse_time(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?)?", s):
        return None
    date, _, rest = s.partition(" ")
    try:
        y, m, d = map(int, date.split("-"))
        if not rest:
            return dt.datetime(y, m, d)
        hh, mm, ss = rest.split(":")
        sec, _, frac = ss.partition(".")
        return dt.datetime(y, m, d, int(hh), int(mm), int(sec), int((frac + "000000")[:6]))
    except ValueError:
        return None


def _profiles(root):
    rows = []
    for r in _visible_lines(root).itertuples():
        f = brute.fields(r.value)
        if f is None:
            continue
        f.update(file_path=r.file_path, line_no=r.line_no, query_id=r.value.rstrip(" ").split(" ")[1])
        rows.append(f)
    df = pd.DataFrame(rows).sort_values(["file_path", "line_no"])
    df = df.drop_duplicates("query_id", keep="first")
    df["start"] = df.start_time.map(_parse_time)
    df["end"] = df.end_time.map(_parse_time)
    df["failed"] = df.query_status.notna() & (df.query_status != "OK")
    return df


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_counts_by_user_day(spark, root):
    p = _profiles(root)
    p = p[p.start.notna()]
    p["day"] = p.start.map(lambda t: t.date())
    want = {
        (u if isinstance(u, str) else None, d): (len(g), int(g.failed.sum()))
        for (u, d), g in p.groupby([p.user_id.fillna("\0null"), "day"])
        for u in [None if u == "\0null" else u]
    }
    got = {(r.user_id, r.day): (r.queries, r.failed) for r in activity.query_counts_by_user_day(spark, root).collect()}
    assert got == want


def _bursts(starts, gap):
    out = []
    for t in sorted(starts):
        if out and (t - out[-1][1]).total_seconds() <= gap:
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return out


def test_activity_bursts(spark, root):
    p = _profiles(root)
    p = p[p.start.notna() & p.user_id.notna()]
    want = set()
    for u, g in p.groupby("user_id"):
        for a, b, n in _bursts(list(g.start), 1800):
            want.add((u, a, b, n))
    got = {(r.user_id, r.activity_start, r.activity_end, r.queries)
           for r in activity.user_activity_sessions(spark, root).collect()}
    assert got == want


def test_failure_streaks(spark, root):
    p = _profiles(root)
    p = p[p.start.notna() & p.user_id.notna()].sort_values(["start", "query_id"])
    want = {}
    for u, g in p.groupby("user_id"):
        best, best_start, run, run_start = 0, None, 0, None
        for f, s in zip(g.failed, g.start):
            if f:
                run += 1
                run_start = s if run == 1 else run_start
                if run > best:
                    best, best_start = run, run_start
            else:
                run = 0
        want[u] = (best, best_start)
    got = {r.user_id: (r.longest, r.streak_start) for r in activity.failure_streaks(spark, root).collect()}
    assert got == want


def test_concurrency_peaks(spark, root):
    p = _profiles(root)
    p = p[p.start.notna() & p.end.notna()]
    p = p[p.start < p.end]
    events = sorted({t for t in list(p.start) + list(p.end)})
    minutes = {}
    for s, e in zip(p.start, p.end):
        m = s.replace(second=0, microsecond=0)
        while m < e:
            minutes.setdefault(m, 0)
            m += dt.timedelta(minutes=1)
    def level(t):
        return int(((p.start <= t) & (p.end > t)).sum())
    want = {}
    for m in minutes:
        inside = [t for t in events if m <= t < m + dt.timedelta(minutes=1)]
        want[m] = max([level(m)] + [level(t) for t in inside])
    got = {r.minute: r.peak for r in durations.concurrency_peak_per_minute(spark, root).collect()}
    assert got == want


def test_fingerprint_example(spark):
    s = "SELECT a FROM t WHERE id IN (1, 2,3) AND s = 'O''Neil'"
    from pyspark.sql import functions as F
    from profile_lake.functions.text import fingerprint

    got = spark.range(1).select(fingerprint(F.lit(s)).alias("f")).first().f
    assert got == "select a from t where id in (?) and s = ?"


def test_table_names(spark):
    from pyspark.sql import functions as F
    from profile_lake.functions.text import table_names

    s = ("INSERT OVERWRITE TABLE db.t1 SELECT * FROM (SELECT 1) x JOIN T2 ON 1 "
         "WHERE a = 'from fake' /* from c1 */ -- join c2\n")
    got = spark.range(1).select(table_names(F.lit(s)).alias("t")).first().t
    assert sorted(set(got)) == ["db.t1", "t2"]
    s2 = "CREATE TABLE IF NOT EXISTS s.x (a int); DROP TABLE IF EXISTS y"
    got2 = spark.range(1).select(table_names(F.lit(s2)).alias("t")).first().t
    assert got2 == ["s.x", "y"]


def test_session_ids_edge_cases(spark):
    df = spark.createDataFrame(
        [("f", 1, "  Session ID: ab:12"), ("f", 2, "\tSession ID:z "), ("f", 3, "Session ID:"),
         ("f", 4, "x Session ID: 1"), ("f", 5, "session id: 1")],
        "file_path string, line_no long, value string",
    )
    got = sorted((r.line_no, r.session_id) for r in texts.session_ids(df).collect())
    assert got == [(1, " ab:12"), (2, "z "), (3, "")]


def test_approx_top_fingerprints_bounds(spark, root):
    p = _profiles(root)
    exact = statements.fingerprint_counts(spark.createDataFrame(
        p[["sql_statement", "user_id", "query_status", "start"]].rename(columns={"start": "start_time_parsed"})
        .astype(object).where(pd.notna, None)
    ))
    truth = {r.fingerprint: r.queries for r in exact.collect()}
    n = sum(truth.values())
    approx = statements.approx_top_fingerprints(
        spark.createDataFrame(p[["sql_statement"]].astype(object).where(pd.notna, None)), 20, 0.001
    ).collect()
    assert len({r.fingerprint for r in approx}) == len(approx) <= 20
    for r in approx:
        assert truth[r.fingerprint] <= r.est_queries <= truth[r.fingerprint] + 0.001 * n
    heavy = {f for f, c in truth.items() if c >= 0.05 * n}
    assert heavy <= {r.fingerprint for r in approx}


def test_approx_top_fingerprints_with_more_shapes_than_counters(spark):
    names = ["hot"] * 400 + [f"t{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)] + ["warm"] * 100
    rows = spark.createDataFrame([(f"select x from {name}",) for name in names], "sql_statement string")
    top = statements.approx_top_fingerprints(rows.repartition(3), 5, 0.02).collect()
    # Every task drops the rare shapes and counts less of the others; the slack makes up for it.
    assert {r.fingerprint: r.est_queries for r in top} == {"select x from hot": 400, "select x from warm": 100}
