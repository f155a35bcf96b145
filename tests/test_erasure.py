"""Messages that mention an account leave every store, and nothing else does."""

from sentiflow.operators import erasure as er
from sentiflow.operators.words import word_counts

# Messages made up for the test: @bob in several spellings, and what only looks like it.
GONE = ["hi @bob", "hi @bob", "@BOB!", "(@Bob) @ann", "@@bob"]
KEPT = ["hi @bobby", "mail me@bob.example", "@ bob", "bob", "", "  ", "@ann", "@ann", None, "@bob_"]


def landed(spark, folder):
    for name, text_col in er.MESSAGE_STORES.items():
        texts = [t for t in GONE + KEPT if t is not None or name != "stream_lines"]
        spark.createDataFrame([(i % 3, t) for i, t in enumerate(texts)], f"n int, {text_col} string").write.parquet(f"{folder}/{name}")
    word_counts(spark.read.parquet(f"{folder}/stream_lines")).write.parquet(f"{folder}/{er.WORD_STORE}")


def contents(spark, folder, name):
    return sorted(map(tuple, spark.read.parquet(f"{folder}/{name}").collect()), key=str)


def test_only_messages_that_mention_the_account_go(spark, scratch):
    landed(spark, f"{scratch}/old")
    accounts = spark.createDataFrame([("bob",), ("bob",), ("nobody",)], "account string")
    report = {r.store: r[1:] for r in er.erase_accounts(spark, f"{scratch}/old", accounts, f"{scratch}/new").collect()}
    for name in er.MESSAGE_STORES:
        expected = [row for row in contents(spark, f"{scratch}/old", name) if row[1] not in GONE]
        assert contents(spark, f"{scratch}/new", name) == expected
        assert report[name] == (len(expected) + len(GONE), len(GONE), len(expected))
    counts = dict(contents(spark, f"{scratch}/new", er.WORD_STORE))
    assert counts["hi"] == 1 and counts["@ann"] == 2 and not {"@bob", "@BOB!", "(@Bob)", "@@bob"} & set(counts)
    assert report[er.WORD_STORE][2] == len(counts) and report[er.WORD_STORE][1] == 4
    again = er.erase_accounts(spark, f"{scratch}/new", accounts, f"{scratch}/newer").collect()
    assert [r.rows_erased for r in again] == [0] * 5


def test_no_requests_erase_nothing(spark, scratch):
    landed(spark, f"{scratch}/old")
    nobody = spark.createDataFrame([], "account string")
    assert all(r.rows_erased == 0 for r in er.erase_accounts(spark, f"{scratch}/old", nobody, f"{scratch}/new").collect())
    for name in [*er.MESSAGE_STORES, er.WORD_STORE]:
        assert contents(spark, f"{scratch}/new", name) == contents(spark, f"{scratch}/old", name)
