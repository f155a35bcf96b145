"""Word polarity and mentions against SQL and plain Python."""

import re
from collections import defaultdict

from sentiflow.plans import insight
from sentiflow.sources import tables as tb
from tests.oracle import assert_same


def test_word_polarity(spark, tables_mid):
    assert_same(insight.word_polarity(spark, tables_mid), tables_mid, insight.WORD_POLARITY_SQL)


def test_mention_sentiment(spark, tables_odd):
    rows = defaultdict(list)
    for r in tb.read_prediction_log(spark, tables_odd).collect():
        for account in {a.lower() for a in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", r.original_text or "")}:
            rows[r.model, account].append((r.original_text, r.prediction))
    expected = {k: (len(v), len({t for t, _ in v}), sum(p == 1 for _, p in v), sum(p == 0 for _, p in v)) for k, v in rows.items()}
    found = insight.mention_sentiment(spark, tables_odd).collect()
    assert {(r.model, r.account): (r.messages, r.texts, r.positive, r.negative) for r in found} == expected
