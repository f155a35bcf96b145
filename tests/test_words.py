"""Word counting, global ranking and arrival-batch views on hand-made rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sentiflow.operators import words as wd
from sentiflow.sources import schemas

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def lines_frame(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), line) for i, s, line in rows],
                                 schemas.STREAM_LINES)


def test_explode_positions_and_empty_tokens(spark):
    df = lines_frame(spark, [(1, 0, " a  b "), (2, 1, ""), (3, 2, "   ")])
    got = [(r.line_id, r.pos, r.word) for r in wd.explode_words(df).orderBy("line_id", "pos").collect()]
    assert got == [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, "")]


def test_global_rank_equals_row_number(spark, scratch):
    rng = random.Random(7)
    rows = [(f"w{rng.randrange(500)}{i}", rng.randrange(5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, count long").repartition(5)
    ranked = wd.with_global_rank(df, ["count", "word"], f"{scratch}/ranking", num_partitions=7)
    want = df.withColumn("want", F.row_number().over(Window.orderBy("count", "word")))
    joined = ranked.join(want, ["word", "count"])
    assert joined.count() == 3000
    assert joined.where(F.col("rank") != F.col("want")).count() == 0


def test_batch_activity_counts_late_rows_in_their_own_batch(spark):
    df = lines_frame(spark, [(1, 0, "a b"), (2, 9, ""), (3, 10, "   "), (4, 3, "late one"), (5, 25, "c")])
    got = {r.batch_start: (r.lines, r.tokens, r.empty_lines) for r in wd.batch_activity(df).collect()}
    assert got == {T0: (3, 5, 1), T0 + dt.timedelta(seconds=10): (1, 0, 1),
                   T0 + dt.timedelta(seconds=20): (1, 1, 0)}


def test_preview_first_lines_per_batch(spark):
    rows = [(i, 0 if i < 15 else 12, f"line {i}") for i in range(20)]
    df = lines_frame(spark, rows + [(3, 0, "line 3")])
    got = wd.preview_batch_lines(df, 10).orderBy("batch_start", "pos").collect()
    first = [r.line_id for r in got if r.batch_start == T0]
    assert first == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert [r.pos for r in got if r.batch_start != T0] == [1, 2, 3, 4, 5]


def test_preview_limits_rows_before_the_shuffle(spark):
    df = lines_frame(spark, [(i, i % 30, "x") for i in range(100)])
    plan = wd.preview_batch_lines(df, 10)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
