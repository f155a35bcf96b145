"""Cleaning and splitting expressions on hand-made rows, odd ones included."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentiflow.functions import text as tx
from sentiflow.operators import features as fx


def one_column(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


CLEAN_CASES = [
    ("@sam Loved the NEW album!! http://x.example/a1 10/10", " loved the new album"),
    ("Room 101 in 30mins, b4 noon", "room 30mins noon"),
    ("mail bob@example.com today", "mail bob today"),
    ("http://@bob next", "http next"),
    ("HTTPS://X.EXAMPLE/A wow", " wow"),
    ("www.example.com rocks", "www example com rocks"),
    ("tea &amp; &quot;cake&quot;", "tea amp quot cake quot"),
    ("couldn't visit the café", "couldn visit the caf"),
    ("ok 42", ""),
    ("tab\there\nand\x0bvertical\x0cfeed\rreturn", "tab here and vertical feed return"),
    ("emoji \U0001F600 between", "emoji between"),
    (None, None),
]


def test_clean_text_cases(spark):
    df = one_column(spark, [c for c, _ in CLEAN_CASES])
    got = [r[0] for r in df.select(tx.clean_text("t")).collect()]
    assert got == [want for _, want in CLEAN_CASES]


def test_cleaned_words(spark):
    df = one_column(spark, ["ok 42", "@sam hello world", None])
    got = [r[0] for r in df.select(tx.split_words(tx.clean_text("t"))).collect()]
    assert got == [[""], ["", "hello", "world"], None]


def test_stop_words_keep_order_and_repeats(spark):
    df = one_column(spark, [" the cat the cat", "cat a dog"])
    got = [r[0] for r in df.select(tx.remove_stopwords("t", ["a", "the"])).collect()]
    assert got == [" cat cat", "cat dog"]


def test_two_word_stop_entry_never_matches(spark):
    df = one_column(spark, [" the cat the cat"])
    assert df.select(tx.remove_stopwords("t", ["a the"])).first()[0] == " the cat the cat"


def test_empty_stop_entry_removes_leading_piece(spark):
    df = one_column(spark, [" cat", ""])
    assert [r[0] for r in df.select(tx.remove_stopwords("t", [""])).collect()] == ["cat", ""]


SPLIT_CASES = [("", [""]), ("   ", []), (" a  b ", ["", "a", "", "b"]), ("a\tb\nc", ["a\tb\nc"]), (None, None)]


def test_split_words_follows_jvm_split(spark):
    df = one_column(spark, [c for c, _ in SPLIT_CASES])
    assert [r[0] for r in df.select(tx.split_words("t")).collect()] == [w for _, w in SPLIT_CASES]


def test_tokenizer_splits_every_whitespace(spark):
    df = spark.createDataFrame([("",), ("   ",), (" a  b ",), ("a\tb\nc",), ("Up PUNCT!",)], "text string")
    got = [r["tokens"] for r in fx.tokenize(df).collect()]
    assert got == [[""], [], ["", "a", "", "b"], ["a", "b", "c"], ["up", "punct!"]]


def test_named_rules_in_order(spark):
    df = one_column(spark, ["http://@bob x", "a@b.example", "A  B"])
    rules = ["urls", "mentions", "no_such_rule", "white_space"]
    got = [r[0] for r in df.select(tx.apply_cleaning_rules("t", rules)).collect()]
    assert got == [" x", "a ", "A B"]


def test_unknown_rule_changes_nothing(spark):
    df = one_column(spark, ["Keep  @this"])
    assert df.select(tx.apply_cleaning_rules("t", ["no_such_rule"])).first()[0] == "Keep  @this"


def test_no_break_space_is_not_whitespace(spark):
    df = one_column(spark, ["a\u00a0 b  c", "@x\u00a0y z"])
    got = df.select(tx.collapse_whitespace("t"), tx.strip_mentions("t")).collect()
    assert got[0][0] == "a\u00a0 b c"
    assert got[1][1] == "  z"


def test_lone_at_sign_stays(spark):
    df = one_column(spark, ["say @ now @"])
    assert df.select(tx.strip_mentions("t")).first()[0] == "say @ now @"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ9 _@:/.\t\n&;é😀hpst")), max_size=40),
                min_size=1, max_size=20))
def test_clean_laws(spark, texts):
    df = one_column(spark, texts).select(tx.clean_text("t").alias("c"))
    rows = df.select("c", tx.clean_text("c").alias("cc"), tx.split_words("c").alias("w")).collect()
    for c, cc, words in rows:
        assert cc == c
        assert not c.endswith(" ")
        assert "  " not in c
        assert all(len(w) >= 3 and not w.isdigit() for w in words[1 if words[:1] == [""] else 0:])
        assert set(c) <= set("abcdefghijklmnopqrstuvwxyz0123456789 ")


@pytest.mark.parametrize("rule,text,want", [
    ("digits", "7 30 b4 2nite 30mins", "    b4 2nite 30mins"),
    ("small_words", "ab abc a1 xyz", "  abc   xyz"),
    ("punctuation", "a-b_c", "a b c"),
])
def test_single_rules(spark, rule, text, want):
    df = one_column(spark, [text])
    assert df.select(tx.replace_rule("t", rule)).first()[0] == want


def test_expressions_stay_in_the_jvm(spark):
    df = one_column(spark, ["x"]).select(tx.clean_text("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_hashed_counts_add_up_to_the_tokens(spark):
    texts = ["Happy happy HAPPY day", "", "   ", "a\tb\nc a", "one two three four five six", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r for r in fx.hashed_term_frequency(df, "text", 16).collect()}
    assert set(got) == {i for i, t in enumerate(texts) if t is not None}
    # Each token's bucket, taken from a row holding that token alone.
    tokens = {tok for r in fx.tokenize(df).collect() for tok in r.tokens}
    singles = spark.createDataFrame([(i, t) for i, t in enumerate(sorted(tokens))], "id long, text string")
    bucket = {sorted(tokens)[r.id]: r.indices[0] for r in fx.hashed_term_frequency(singles, "text", 16).collect()}
    for r in fx.tokenize(df).collect():
        expected = {}
        for tok in r.tokens:
            expected[bucket[tok]] = expected.get(bucket[tok], 0.0) + 1.0
        row = got[r.id]
        assert list(row.indices) == sorted(expected)
        assert list(row["values"]) == [expected[i] for i in sorted(expected)]
        assert sum(row["values"]) == len(r.tokens)


def test_hash_bucket_of_a_word(spark):
    row = fx.hashed_term_frequency(spark.createDataFrame([("the The",)], "text string"), "text", 100).first()
    assert (row.indices, row["values"]) == ([17], [2.0])
