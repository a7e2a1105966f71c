"""The parallel building blocks equal their single-partition definitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftwise.functions.text import escape_special
from shiftwise.operators.ranking import global_rank
from shiftwise.operators.sequence import Carry, scan


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # one hot key
        day = rnd.randint(0, 20)
        v = rnd.choice([None, rnd.randint(-5, 50)])
        out.append((i, key, day, rnd.randint(0, 1000), v))
    return out


def test_scan_equals_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, day int, t int, v int")
    init = spark.createDataFrame([(1, 99, 5), (3, None, 7)], "k long, last_v int, total int")
    got = scan(df, "k", F.col("day"), ["day", "t", "id"],
               [Carry("last_v", F.col("v")), Carry("max_v", F.col("v"), "max"), Carry("total", F.col("v"), "sum")],
               initial=init.select("k", "last_v", F.col("last_v").alias("max_v"), "total"))
    w = Window.partitionBy("k").orderBy("day", "t", "id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ref = df.join(init, "k", "left").select(
        "id",
        F.coalesce(F.last("v", True).over(before), F.col("last_v")).alias("last_v"),
        F.greatest(F.max("v").over(before), F.col("last_v")).alias("max_v"),
        (F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
         + F.coalesce(F.col("total"), F.lit(0))).alias("total"),
    )
    a = sorted(tuple(r) for r in got.select("id", "last_v", "max_v", "total").collect())
    b = sorted(tuple(r) for r in ref.collect())
    assert a == b


def test_global_rank_is_row_number(spark):
    rows = [(i, random.Random(i).randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(13)
    order = [F.col("v").desc(), F.col("id").desc()]
    got = dict(global_rank(df, order).select("id", "rank").collect())
    ref = dict(df.select("id", F.row_number().over(Window.orderBy(*order)).alias("r")).collect())
    assert got == ref


def _escape(s):
    if s is None:
        return None
    return "".join(f"&#{ord(c)};" if c in "&\"'<>" or ord(c) < 32 else c for c in s)


def test_escape_matches_python_rule(spark):
    # Made-up strings, including control characters and non-ASCII text.
    samples = ["plain", "a&b", "<tag attr=\"x\">", "it's", "tab\there", "nl\nx", "\x00\x1f", "ünï©ødé 🙂 & co",
               "", None, "&#38;"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(escape_special(F.col("s"))).collect()]
    assert got == [_escape(s) for s in samples]
