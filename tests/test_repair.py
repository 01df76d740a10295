"""Repairing the profile table, compared with the same repair in plain Python."""

import datetime as dt
import os
from collections import Counter

import pytest

from profile_lake.schema import PROFILE_TABLE
from profile_lake.sinks.repair import repair_table
from profile_lake.sinks.tables import append_to_table, create_profile_table
from tests.brute import WS

COLUMNS = [field.name for field in PROFILE_TABLE.fields]


@pytest.fixture(params=["sf0.001", "odd"])
def table(request, spark, data_dir, tmp_path):
    name = f"repaired_{request.param.replace('.', '_')}_{tmp_path.name.replace('-', '_')}"
    create_profile_table(spark, name, f"{tmp_path}/table")
    append_to_table(spark.read.parquet(os.path.join(data_dir, request.param, "loaded_profiles.parquet")), spark, name)
    yield name
    spark.sql(f"DROP TABLE {name}")


def rows(frame):
    return Counter(tuple(row) for row in frame.select(*COLUMNS).collect())


def repaired(row):
    row = dict(zip(COLUMNS, row))
    row["user_id"] = row["user_id"] and row["user_id"].strip(WS)
    row["sql_statement"] = row["sql_statement"] and row["sql_statement"].replace("\n", " ").strip(WS)
    at = row["ingestion_ts"].astimezone(dt.timezone.utc)
    row["ingestion_date"], row["ingestion_hour"] = int(at.strftime("%Y%m%d")), at.hour
    return tuple(row.values())


def files(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}


def test_repair(spark, table, tmp_path):
    before, old_files = rows(spark.table(table)), files(tmp_path / "table")
    touched = repair_table(spark, table)
    want = Counter({repaired(row): 1 for row in before})
    assert rows(spark.table(table)) == want
    # No old copy is left for those who read the files, either.
    assert rows(spark.read.parquet(f"{tmp_path}/table")) == want

    wrong = {row[-2:] for row, n in before.items() if n > 1 or repaired(row) != row}
    copies = Counter(repaired(row)[-2:] for row, n in before.items() if repaired(row) != row or n > 1)
    assert set(touched) == wrong | set(copies)
    kept = {path for path in old_files if path.endswith(".parquet") and not any(
        f"ingestion_date={date}/ingestion_hour={hour}/" in path for date, hour in touched)}
    new_files = files(tmp_path / "table")
    assert kept and all(new_files[path] == old_files[path] for path in kept)

    assert repair_table(spark, table) == []
    assert files(tmp_path / "table") == new_files


def test_only_copies(spark, table):
    before = rows(spark.table(table))
    repair_table(spark, table, clean=False)
    assert rows(spark.table(table)) == Counter(dict.fromkeys(before, 1))
