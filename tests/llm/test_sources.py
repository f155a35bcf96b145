"""Source divergence against plain Python sums over all terms."""

import re
from collections import Counter, defaultdict

from sentiflow.llm.source_divergence import audit_sources
from sentiflow.llm.storage import Workspace


def brute_force(rows, least_docs=3, top=200):
    """Every row of the report, from dense counts of every term in every source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        size = len(kept)

        def shares(groups):
            own = Counter()
            for g in groups:
                own.update({t: counts[g][t] for t in kept})
            whole = sum(own.values()) + size
            return own, {t: 1 + 10**9 * (own[t] + 1) // whole for t in kept}

        own, p = shares([(lang, source)])
        excess = lambda q: {t: (p[t] - q[t]) ** 2 // q[t] for t in kept}
        pairs = [(-sum(excess(shares([g])[1]).values()), g[1]) for g in counts if g[0] == lang and g[1] != source]
        q = shares([g for g in counts if g[0] == lang])[1]
        terms = [(-v, t) for t, v in excess(q).items() if own[t] and p[t] > q[t]]
        order = lambda found: sorted(found, key=lambda x: (x[0], x[1].encode()))
        out |= {(lang, source, "pair", item, -v, i) for i, (v, item) in enumerate(order(pairs), 1)}
        out |= {(lang, source, "term", item, -v, i) for i, (v, item) in enumerate(order(terms)[:top], 1)}
    return out


def report(spark, docs, **settings):
    rows = [tuple(r) for r in audit_sources(docs, Workspace(spark, "test"), **settings).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_all_sums_equal_brute_force(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet").select("text", "lang", "source")
    assert report(spark, docs) == brute_force([tuple(r) for r in docs.collect()])


def test_nulls_small_sources_and_repeated_rows(spark, odd_docs, no_docs):
    rows = [("A b c été", "x", "s"), ("a B c", "x", "t"), ("a b 1 c d", "x", None), ("a b", "x", "s"), ("a b", "x", "s"), (None, "x", "empty"),
            ("", None, None), ("rare words", "y", "s"), ("other words", "y", "t"), ("a-b a_b", "x", "")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert report(spark, docs, top_terms=2) == brute_force(rows, top=2)
    assert report(spark, docs, least_docs=1) == brute_force(rows, least_docs=1)
    odd = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    assert report(spark, odd_docs, least_docs=1) == brute_force(odd, least_docs=1)
    assert report(spark, no_docs) == set()
