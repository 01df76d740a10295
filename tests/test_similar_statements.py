"""Similar pairs among many statement shapes that are made of the same few words."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from profile_lake.plans.statements import _narrowed, similar_pairs


def made_up_shapes(count):
    """Made-up statements: a few columns and tables in random order, some with one word changed."""
    draw = random.Random(5)
    columns = ["qty", "price", "dt", "id", "flag"]
    shapes = {"drop x", "x", "a b c"}
    while len(shapes) < count:
        words = ["select", *draw.choices(columns, k=draw.randint(1, 6)), "from", draw.choice("uvw")]
        words += ["where", *draw.choices(columns, k=draw.randint(1, 3)), "= ? group by ? order by n desc limit ?"]
        shapes |= {" ".join(words), " ".join([*words, ";"])}
    return sorted(shapes)


def shingle_set(shape):
    words = shape.split(" ")
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))}


@pytest.mark.parametrize("threshold", [0.8, 0.45])
def test_equals_comparing_all_pairs(spark, threshold):
    shapes = made_up_shapes(400)
    expected = {}
    for a, b in combinations(shapes, 2):
        one, two = shingle_set(a), shingle_set(b)
        if len(one & two) / len(one | two) >= threshold:
            expected[a, b] = len(one & two) / len(one | two)
    rows = similar_pairs(spark.createDataFrame([(s,) for s in shapes], "fingerprint string"), threshold).collect()
    assert len(rows) == len(expected) > 100
    assert {(r.fp_a, r.fp_b): r.jaccard for r in rows} == expected


def test_large_groups_are_split_unless_members_are_alike(spark):
    # Group 1: sets that share number 1 only. Group 2: sets that differ in their last number only.
    sets = [(1, i, [100 * i + j for j in range(9)]) for i in range(40)]
    sets += [(2, 50 + i, [*range(8), 1000 + i]) for i in range(40)]
    rows = [(key, i, 10, 1, rest) for key, i, rest in sets]
    groups = spark.createDataFrame(rows, "key long, id long, n long, shared long, rest array<long>")
    split = _narrowed(groups, 4, 5)
    sizes = {r["key"]: r["count"] for r in split.groupBy("key").count().collect()}
    assert sizes.pop(2) == 40 and 1 not in sizes
    assert set(sizes.values()) == {1}
    assert split.where(F.col("key") != 2).select("id").distinct().count() == 40
