"""N-gram links, components and benchmark search against brute force."""

import random
import re

from sentiflow.llm import decontamination as dc
from sentiflow.llm import ngram_join as nj
from sentiflow.llm.components import connected_components
from sentiflow.llm.storage import Workspace


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute_force(rows):
    """Set size, smallest linked id and number of links of every document, comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    links = dict.fromkeys(group, 0)
    for a, x in sets:
        for b, y in sets:
            if a != b and x and 100 * len(x & y) >= 80 * len(x | y):
                links[a] += 1
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(s), group[i], links[i]) for i, s in sets}


def test_links_equal_brute_force_near_the_threshold(spark):
    rng = random.Random(3)
    rows = []
    for size in (4, 5, 6, 9, 14, 30, 60, 150):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(9):
            copy = words.copy()
            for _ in range(rng.randrange(1 + size // 25)):
                copy[rng.randrange(size)] = f"w{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy[:rng.randrange(size * 4 // 5, size + 1)])))
    found = nj.ngram_links(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark, "test")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(rows)


def test_crowded_fragments_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(nj, "LISTED_GROUP", 3)
    monkeypatch.setattr(nj, "SETS_PER_BLOCK", 7)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(40):
        copy = words.copy()
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(120)] = f"n{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    found = nj.ngram_links(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark, "test")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(rows)


def test_odd_rows_link_as_documented(spark, odd_docs, no_docs):
    found = nj.ngram_links(odd_docs, Workspace(spark, "test")).collect()
    by_id = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found}
    assert len(found) == odd_docs.count()
    assert by_id[1] == (396, 1, 2) and by_id[3][1] == 1
    assert by_id[4] == (0, 4, 0) and by_id[5] == (0, 5, 0) and by_id[6] == (0, 6, 0)
    assert by_id[8] == (1, 7, 3) and by_id[None] == (1, 7, 3)
    assert nj.ngram_links(no_docs, Workspace(spark, "test")).count() == 0
    kept = nj.keep_one_per_group(odd_docs, Workspace(spark, "test"))
    assert kept.columns[0] == "doc_id" and set(kept.columns) == set(odd_docs.columns)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 4, 5, 6, 7, 9, 10]


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 50), (31, 30), (None, 3), (32, 31), (31, 30)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(1, 21)}, 31: 30, 32: 30}


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        row, last = [i], row
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_closest_is_the_edit_distance():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(low, 12))) for low in (1, 0))
        assert dc.closest(item, text)[0] == edit_distance_inside(item, text)


def test_search_equals_comparing_every_item_with_every_text():
    """Texts made up for the test, with items in which a known number of characters was changed, dropped or doubled."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcde", k=rng.randrange(1, 7)))
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 8, 16])))) for i in range(30)]
    finder, hits = dc.Finder(items, 0.05), 0
    for _ in range(150):
        planted = list(rng.choice(items)[1])
        for _ in range(rng.randrange(5)):
            planted[rng.randrange(len(planted))] = rng.choice(["", "x", "ab"])
        text = " ".join([*(word() for _ in range(rng.randrange(9))), *"".join(planted).split(), *(word() for _ in range(rng.randrange(9)))])
        expected = {}
        for i, item in items:
            budget = int(len(item) * 0.05)
            distance = edit_distance_inside(item, text) if budget else int(f" {item} " not in f" {text} ")
            if distance <= budget:
                expected[i] = distance
        found = finder.find(text)
        assert {i: distance for i, _, distance in found} == expected
        assert all(0 < end <= len(text) for _, end, _ in found)
        hits += len(found)
    assert hits > 50
    assert not dc.Finder([(1, "art")], 0.05).find("we start the engine") and dc.Finder([(1, "art")], 0.05).find("art") == [(1, 3, 0)]


def test_benchmark_items_are_found_within_the_budget(spark, odd_docs, no_docs):
    item = "The quick brown fox jumps over the lazy dog while eleven wizards watch it from afar."
    near, far = item.replace("fox", "fax").replace("afar", "afa"), item[::-1]
    docs = spark.createDataFrame([(1, f"Before. {item} After."), (2, f"x {near.upper()} y"), (3, far), (4, None), (5, item[:60])],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in dc.find_benchmark_items(docs, bench).collect()}
    assert found == {(1, 7, 0), (2, 7, 2)}
    assert sorted(r.doc_id for r in dc.remove_contaminated(docs, bench).collect()) == [3, 4, 5]
    assert dc.remove_contaminated(odd_docs, bench).count() == odd_docs.count()
    assert dc.find_benchmark_items(no_docs, bench).count() == dc.find_benchmark_items(docs, bench.limit(0)).count() == 0
