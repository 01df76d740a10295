"""Tokens of log lines as base64 text."""

from pyspark.sql import functions as F

from profile_lake.functions.payload import base64_alphabet


def test_base64_alphabet(spark):
    # Made-up tokens: clean, URL-safe, with foreign characters or a line break at the end, padded, empty, missing.
    tokens = {"aB3+/": "aB3+/", "a-_b": "a+/b", "a*b\nc\n": "abc", "ab\n": "ab", "é a.b=c": "ab", "ab==": "ab", "": "", None: None}
    frame = spark.createDataFrame([(t,) for t in tokens], "token string")
    assert {r.token: r.clean for r in frame.select("token", base64_alphabet(F.col("token")).alias("clean")).collect()} == tokens
