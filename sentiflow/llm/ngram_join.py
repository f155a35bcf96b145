"""Similarity join of documents on the Jaccard overlap of their word n-grams.

The n-grams of the whole corpus are ordered by their hash, and that order is
cut into fragments.  Two documents with a Jaccard similarity of t differ in at
most ``D = (1 - t) / (1 + t)`` times the size of both sets, so they differ in at
most D fragments.  Each document shows the content of its first D + 1 fragments
in an order that puts telling fragments first; similar documents then have one
in common, and others are not compared.  Near copies have many fragments in
common and would meet at each, so candidates are found in two turns: sets first
meet at a few of their fragments, which finds most groups, and then at all, where
only sets of different groups count.  Two further steps use the fragments:

- the numbers of n-grams per fragment bound the overlap of a pair from above;
- the overlap itself is counted fragment by fragment and summed per pair.

Links and groups are exact up to equal 64-bit hashes of different n-grams or
n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import words as wd
from sentiflow.llm.components import connected_components
from sentiflow.llm.memory import lean
from sentiflow.llm.storage import Workspace, read, row_key, without

#: Sizes of sets are put in classes that grow by this factor; each class has its own fragments.
CLASS_GROWTH = 1.5
#: Fragments of each set that it shows in the first turn.
FIRST_KEYS = 16
#: Fragment keys compared in one task.
KEYS_PER_BUCKET = 1_000_000
#: Sets showing the same fragment up to which all their pairs are listed; larger groups stay together unlisted.
LISTED_GROUP = 20
#: Documents read to find frequent n-grams, and how many of them must hold one.
SAMPLED_DOCUMENTS, FREQUENT_IN = 10_000, 3
#: The leading bits of an n-gram's hash that say whether it counts as frequent.
FREQUENT_BITS = 22
#: Sets and n-grams whose overlaps are counted in one task; larger clusters are cut into blocks.
SETS_PER_BLOCK = 1024
NGRAMS_PER_BLOCK = 1_000_000
#: Rows (of under 100 bytes) up to which the list of texts to read again is sent to every executor.
BROADCAST_ROWS = 500_000
#: n-grams of the global order whose overlaps are counted at once.
NGRAMS_PER_FRAGMENT = 4096

_U = np.uint64


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams.

    Words are lower-cased (A-Z) runs without ASCII white space.  A text with
    fewer words than ``size`` has its whole word sequence as the only n-gram;
    null, empty and blank texts have none.
    """
    flat, starts = wd.split_words(texts, wd.LOWER_CASE)
    codes, vocabulary = wd.distinct(flat)
    hashes = wd.hash_words(vocabulary)[codes] if len(vocabulary) else np.zeros(0, _U)
    weights = wd.mix(np.arange(1, size + 1, dtype=_U)) | _U(1)
    grams = np.zeros(max(0, len(hashes) - size + 1), _U)
    for k in range(size):
        grams += hashes[k:k + len(grams)] * weights[k]
    grams = wd.mix(grams)
    for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        count = stop - start
        if count >= size:
            own = np.sort(grams[start:stop - size + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif count:
            yield wd.mix((hashes[start:stop] * weights[:count]).sum(keepdims=True) + _U(count))
        else:
            yield grams[:0]


def _class_start(k: int) -> int:
    return math.ceil(CLASS_GROWTH ** k)


def _set_id(grams: np.ndarray) -> int:
    """One number for all sets with these n-grams."""
    return int(wd.mix(wd.mix(grams + _U(7)).sum(keepdims=True) + _U(len(grams))).view(np.int64)[0])


def fragment_keys(grams: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Keys for the contents of a set's first fragments; similar sets have a key in common.

    A set is cut with the fragments of its own size class, and also with those
    of the next class if a similar set can be that large.  ``frequent`` tells
    by the leading bits of an n-gram whether many documents hold it.  It only
    affects how many dissimilar sets meet: fragments with several n-grams come
    first, those with only one or only frequent n-grams later, empty ones last.
    """
    own = max(0, int(math.log(len(grams), CLASS_GROWTH)) - 1)
    while _class_start(own + 1) <= len(grams):
        own += 1
    reaches = len(grams) * 100 >= percent * _class_start(own + 1)
    mixed, common, keys = wd.mix(grams), frequent[grams >> _U(64 - FREQUENT_BITS)], []
    for size_class in (own, own + 1)[:1 + reaches]:
        largest = _class_start(size_class + 1) - 1
        shown = 2 * largest * (100 - percent) // (100 + percent) + 1
        fragments = shown + shown // 4 + (2 if shown > 1 else 0)
        fragment = (((grams >> _U(32)) * _U(fragments)) >> _U(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1]]))
        rank, content = np.full(fragments, 3), np.zeros(fragments, _U)
        held = fragment[first]
        rank[held] = np.where(np.logical_and.reduceat(common, first), 2, np.diff(first, append=len(grams)) == 1)
        content[held] = np.add.reduceat(mixed, first)
        chosen = np.argsort(rank, kind="stable")[:shown]
        keys.append(wd.mix(content[chosen] + wd.mix((chosen + (size_class << 40) + 1).astype(_U))))
    return np.concatenate(keys)


def spread(grams: np.ndarray) -> np.ndarray:
    """How many n-grams lie in each of 2^k equal fragments, about eight in each."""
    bits = max(0, (len(grams) // 8).bit_length() - 1)
    return np.minimum(np.bincount((grams >> _U(32) >> _U(32 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """At least so many n-grams are in only one of two sets with these spreads."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    return int(np.abs(a.reshape(len(b), -1).sum(1, dtype=np.int64) - b).sum())


def _leading_bits(size: int):
    """The leading bits of the n-grams of each set, sets with equal n-grams under one number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.slices(batches, "text"):
            bits = {_set_id(g): np.unique(g >> _U(64 - FREQUENT_BITS)) for g in ngram_sets(batch["text"], size)}
            owner = np.repeat(np.fromiter(bits, np.int64, len(bits)), [len(b) for b in bits.values()])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(list(bits.values())).astype(np.int32))], ["set_id", "bits"])
    return lean(run)


def frequent_ngrams(rows: DataFrame, size: int) -> np.ndarray:
    """Flags of fixed size for n-grams that many documents hold, judged by a bounded sample.

    The sample decides only in which order fragments are shown, never what links.
    """
    step = 1 + rows.count() // SAMPLED_DOCUMENTS
    sample = rows.where(F.expr(f"pmod(xxhash64(coalesce(doc_id, text_key)), {step}) = 0")).select("text")
    held = sample.mapInArrow(_leading_bits(size), "set_id long, bits int").distinct().groupBy("bits").count()
    flags = np.zeros(1 << FREQUENT_BITS, bool)
    flags[held.where(F.col("count") >= FREQUENT_IN).select("bits").toArrow()["bits"].to_numpy()] = True
    return flags


def _sketch(size: int, percent: int, frequent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.slices(batches, "text"):
            counts, ids, keys, spreads, seen = [], [], [], [], set()
            for grams in ngram_sets(batch["text"], size):
                set_id = _set_id(grams)
                new = len(grams) > 0 and set_id not in seen
                counts.append(len(grams))
                ids.append(set_id)
                keys.append(np.sort(fragment_keys(grams, percent, frequent.value)).tobytes() if new else None)
                spreads.append(spread(grams).tobytes() if new else None)
                seen.add(set_id)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(spreads, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys", "spread"])
    return lean(run)


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _deal(buckets: int):
    """Send every key with its owner, and the owner's group so far, to the key's bucket.

    Of more than ``LISTED_GROUP`` owners of a key in one run of rows, only the
    first goes on, marked in the last bit of its place; ties hold the others to it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.slices(batches, "keys", KEYS_PER_BUCKET * 8):
            held = batch.filter(batch["keys"].is_valid())
            if not len(held):
                continue
            lengths = np.array([len(k.as_buffer()) // 8 for k in held["keys"]])
            keys = np.frombuffer(b"".join(k.as_buffer() for k in held["keys"]), _U)
            place = np.repeat(np.arange(len(held), dtype=np.uint32), lengths)
            owners, groups, sizes = (held[c].to_numpy() for c in ("set_id", "root", "n_shingles"))
            order = np.argsort(keys, kind="stable")
            keys, place = keys[order], place[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            group = np.diff(first, append=len(keys))
            crowded = np.repeat(group > LISTED_GROUP, group)
            centre = np.repeat(place[first], group)
            tied = crowded & (place != centre)
            apart = tied & (groups[place] != groups[centre])
            a, b = _distinct_pairs(owners[place[apart]], owners[centre[apart]])
            keys, place, crowded = keys[~tied], place[~tied], crowded[~tied].astype(np.uint32)
            bucket = ((keys >> _U(32)) * _U(buckets)) >> _U(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=_U))
            rows = [(-1 - int(a[0]) % buckets, a.tobytes(), None, b.tobytes(), None, None)] if len(a) else []
            for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if j > i:
                    own, new = np.unique(place[i:j], return_inverse=True)
                    places = new.astype(np.uint32) * np.uint32(2) + crowded[i:j]
                    rows.append((k, keys[i:j].tobytes(), places.tobytes(), owners[own].tobytes(),
                                 (groups[own] ^ owners[own]).tobytes(), sizes[own].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 5), strict=True)],
                ["bucket", "keys", "places", "owners", "groups", "sizes"])
    return lean(run)


# Zero bytes stand for the groups of owners that are alone in theirs, which takes no room in compressed files.
_KEYED = "bucket int, keys binary, places binary, owners binary, groups binary, sizes binary"


def _meet(percent: int):
    """Pairs of sets of different groups that show the same fragment; ``sure`` ones tie a large group together."""
    def run(table: pa.Table) -> pa.Table:
        owners = [np.frombuffer(k.as_buffer(), np.int64) for k in table["owners"]]
        if table["bucket"][0].as_py() < 0:
            a, b = _distinct_pairs(np.frombuffer(b"".join(k.as_buffer() for k in table["keys"]), np.int64), np.concatenate(owners))
            return pa.table({"a": a, "b": b, "sure": np.ones(len(a), bool)})
        keys = np.frombuffer(b"".join(k.as_buffer() for k in table["keys"]), _U)
        before = np.cumsum([0, *map(len, owners)])
        places = [np.frombuffer(p.as_buffer(), np.uint32) for p in table["places"]]
        marked = np.concatenate(places) % 2 == 1
        place = np.concatenate([p // 2 + n for p, n in zip(places, before[:-1], strict=True)])
        owners = np.concatenate(owners)
        groups = np.frombuffer(b"".join(g.as_buffer() for g in table["groups"]), np.int64) ^ owners
        sizes = np.frombuffer(b"".join(k.as_buffer() for k in table["sizes"]), np.uint32).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        keys, place = keys[order], place[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        group = np.diff(first, append=len(keys))
        crowded = np.repeat((group > LISTED_GROUP) | np.logical_or.reduceat(marked[order], first), group)
        centre = np.repeat(place[first], group)
        apart = crowded & (groups[place] != groups[centre])
        tied = _distinct_pairs(owners[place[apart]], owners[centre[apart]])
        left, right = [tied[0][:0]], [tied[0][:0]]
        for gap in range(1, LISTED_GROUP):
            start = np.flatnonzero((keys[gap:] == keys[:-gap]) & ~crowded[gap:]) if gap < len(keys) else []
            if not len(start):
                break
            i, j = place[start], place[start + gap]
            near = (100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j])) & (groups[i] != groups[j])
            i, j = owners[i[near]], owners[j[near]]
            left.append(np.minimum(i, j))
            right.append(np.maximum(i, j))
        a, b = _distinct_pairs(np.concatenate(left), np.concatenate(right))
        return pa.table({"a": np.concatenate([a, tied[0]]), "b": np.concatenate([b, tied[1]]),
                         "sure": np.repeat([False, True], [len(a), len(tied[0])])})
    return lean(run)


def _can_link(percent: int):
    """Drop pairs whose spreads already show that they differ in too many n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["size_a"].to_pylist(), batch["size_b"].to_pylist(),
                       *([np.frombuffer(s.as_buffer(), np.uint8) for s in batch[c]] for c in ("spread_a", "spread_b")), strict=True)
            kept = [(100 + percent) * least_difference(a, b) <= (100 - percent) * (m + n) for m, n, a, b in both]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return lean(run)


def _candidates(shown: DataFrame, spreads: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Pairs ``a, b`` of sets that may link, of those that ``shown`` (``set_id, root, n_shingles, keys``) has in different groups."""
    total = shown.agg(F.sum(F.octet_length("keys")).alias("n")).first().n or 0
    pairs = work.store(shown.mapInArrow(_deal(1 + total // 8 // KEYS_PER_BUCKET), _KEYED)
                       .groupBy("bucket").applyInArrow(_meet(percent), "a long, b long, sure boolean"), "pairs")
    likely = pairs.where("not sure").select("a", "b").distinct()
    for end in ("a", "b"):
        likely = likely.join(spreads.select(*(F.col(c).alias(n) for c, n in (
            ("set_id", end), ("spread", f"spread_{end}"), ("size", f"size_{end}")))), end)
    return likely.mapInArrow(_can_link(percent), "a long, b long").union(pairs.where("sure").select("a", "b"))


def _read_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.slices(batches, "text"):
            grams = pa.array([g.tobytes() for g in ngram_sets(batch["text"], size)], pa.binary())
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([batch[n] for n in kept] + [grams], [*kept, "ngrams"])
    return lean(run)


def shared_ngrams(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many n-grams each set of ``rows`` shares with each of ``columns``.

    The n-grams that more than one set holds are taken in their global order,
    a fragment at a time; the overlaps of all fragments add up per pair.
    """
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    again = ~new | ~np.append(new[1:], True)
    place, owner = np.cumsum(new[again]) - 1, owner[again]
    total = np.zeros((len(rows), len(columns)), np.int64)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, NGRAMS_PER_FRAGMENT):
        i, j = np.searchsorted(place, [low, low + NGRAMS_PER_FRAGMENT])
        holds = np.zeros((len(sets), min(NGRAMS_PER_FRAGMENT, int(place[j - 1]) - low + 1)), np.float32)
        holds[owner[i:j], place[i:j] - low] = 1
        total += (holds[rows] @ holds[columns].T).astype(np.int64)
    return total


def _link(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        _, once = np.unique(ids, return_index=True)
        table = table.take(once)
        ids, copies = table["set_id"].to_numpy(), table["copies"].to_numpy()
        part, low, high = table["part"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        sets = [np.frombuffer(g.as_buffer(), _U) for g in table["ngrams"]]
        sizes = np.array([len(s) for s in sets])
        rows, columns = np.flatnonzero(part == low), np.flatnonzero(part == high)
        common = shared_ngrams(sets, rows, columns)
        linked = 100 * common >= percent * (sizes[rows][:, None] + sizes[columns][None, :] - common)
        if low == high:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(ids), np.int64)
        links[rows] += linked @ copies[columns]
        if low != high:
            links[columns] += copies[rows] @ linked
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before, none = root.copy(), np.iinfo(np.int64).max
            if len(rows) and len(columns):
                root[rows] = np.minimum(root[rows], np.where(linked, root[columns][None, :], none).min(1))
                root[columns] = np.minimum(root[columns], np.where(linked, root[rows][:, None], none).min(0))
        some = links > 0
        return pa.table({"a": ids[some], "b": root[some], "links": links[some]})
    return lean(run)


def ngram_links(docs: DataFrame, work: Workspace, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of word n-grams are similar, and name each group of linked ones.

    Two documents link when their sets have at least ``percent`` % of their
    union in common.  ``docs`` needs ``doc_id`` (long) and ``text``; other
    columns are ignored.  Returns one row per row of ``docs``:

    - ``doc_id``;
    - ``n_shingles``: size of its set; 0 for null, empty or blank texts, which link with nothing;
    - ``component_id``: smallest ``doc_id`` that can be reached over links, itself included;
    - ``n_links``: number of rows it links with.

    Rows with equal sets, repeated rows included, count as linked copies and
    are compared once.  A row without ``doc_id`` takes part and never names a group.
    """
    return _linked_rows(docs, work, size, percent).drop("text_key", "root")


def _linked_rows(docs: DataFrame, work: Workspace, size: int, percent: int) -> DataFrame:
    """The result of ``ngram_links`` with the hash of each row's text and the number of its group."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(rows, size))
    sketches = work.store(rows.mapInArrow(
        _sketch(size, percent, frequent),
        "doc_id long, text_key long, n_shingles long, set_id long, keys binary, spread binary"), "sketches")
    filled = sketches.where("n_shingles > 0")

    spreads = filled.where("spread is not null").groupBy("set_id").agg(
        F.first("spread").alias("spread"), F.first("n_shingles").alias("size"))
    keyed = filled.where("keys is not null").select("set_id", "n_shingles", "keys")
    first_keys = keyed.withColumns({"root": F.col("set_id"), "keys": F.substring("keys", 1, 8 * FIRST_KEYS)})
    found = connected_components(_candidates(first_keys, spreads, percent, work), work)
    few = found.count() <= BROADCAST_ROWS
    grouped = keyed.join(F.broadcast(found) if few else found, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root"), "n_shingles", "keys")
    roots = connected_components(_candidates(grouped, spreads, percent, work).union(found), work)
    clusters = work.store(roots.union(roots.select("root", "root").distinct()), "clusters")

    sets = filled.groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"),
        F.min(F.struct("doc_id", "text_key")).alias("source"))
    sets = work.store(sets.join(clusters.withColumnRenamed("node", "set_id"), "set_id", "left"), "sets")
    candidates = sets.where("root is not null")
    parts = candidates.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / SETS_PER_BLOCK), F.ceil(F.sum("size") / NGRAMS_PER_BLOCK)).cast("int").alias("parts"))
    wanted = candidates.join(parts, "root").select(
        "set_id", "copies", "root", "parts", "source.text_key", F.col("source.doc_id").alias("source_id"))
    if candidates.count() <= BROADCAST_ROWS:  # else a shuffled join, which moves all texts once
        wanted = F.broadcast(wanted)
    blocks = (rows.join(wanted, (rows.text_key == wanted.text_key) & rows.doc_id.eqNullSafe(wanted.source_id))
              .select("set_id", "copies", "root", "parts", "text")
              .mapInArrow(_read_sets(size), "set_id long, copies long, root long, parts int, ngrams binary")
              .withColumn("part", F.expr("cast(pmod(xxhash64(set_id), parts) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("set_id", "copies", "root", "part", "ngrams", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high")))
    links = work.store(blocks.groupBy("root", "low", "high").applyInArrow(
        _link(percent), "a long, b long, links long"), "links")

    groups = connected_components(links.select("a", "b"), work).withColumnRenamed("node", "set_id")
    counted = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    named = (sets.select("set_id", "copies", "first_id").join(groups, "set_id", "left")
             .withColumn("root", F.coalesce("root", "set_id")))
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = (named.join(first, "root").join(counted, "set_id", "left")
             .select("set_id", "root", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return sketches.join(named, "set_id", "left").select(
        "doc_id", "text_key", "root", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(F.lit(0)).alias("n_links"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common 5-word shingles."""
    return ngram_links(read(spark, tables_dir, "documents"), Workspace(spark, "ngram-join"))


def keep_one_per_group(docs: DataFrame, work: Workspace, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of every group of linked documents, with all columns of ``docs``.

    It is the one with the smallest ``doc_id``; a row without one is kept only
    if the whole group has none.  Of rows with equal ``doc_id`` and text, one stays.
    """
    rows = work.store(_linked_rows(docs, work, size, percent).select(
        row_key(F.col("text_key")).alias("row_key"), F.when(F.col("n_shingles") > 0, F.col("root")).alias("root"),
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key").alias("rank")), "rows")
    first = rows.where("root is not null").groupBy("root").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = work.store(rows.join(first, "root").where("rank != first").select("row_key").distinct(), "dropped")
    kept = without(docs, F.xxhash64("text"), dropped)
    repeated = work.store(rows.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key"), "repeated")
    if repeated.isEmpty():
        return kept
    key = row_key(F.xxhash64("text"))
    again = kept.join(repeated, key == repeated["row_key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, F.xxhash64("text"), repeated).union(again)
