"""How far the sources of a corpus differ in the terms they use, pair by pair and term by term.

Within a language, every kept term has a share in each source.  The divergence of
source a from source b sums ``(p - q)^2 / q`` over all kept terms, p being the
share in a and q that in b.  Most terms are missing from most sources, so the sum
starts from the value that all terms would have if they were missing from both,
and is corrected for those that aren't:

- a term that a source holds changes that source's pairs with all others;
- two sources that hold a term together change their own pair once more.

A frequent-pattern tree holds a path for each term: its counts by source, in one
order of the sources.  Terms with equal beginnings share nodes, so a correction
is made once for a node and each of its ancestors, times the number of terms
below.  Spark deals the paths out in their order; each task builds the branches
it gets, and the corrections of all tasks add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm import words as wd
from sentiflow.llm.storage import Workspace, read

#: A share is a whole number of billionths, plus one.  The two factors let it be divided exactly in 64 bits.
_BILLION = (31_250, 32_000)
#: Places of paths (terms times the longest path) that a task looks at together.
CELLS = 1 << 20

_BYTES = np.arange(256)
#: Keeps ASCII letters, lower-cased, and all non-ASCII characters; everything else separates terms.
LETTERS = np.where((_BYTES >= 48) & (_BYTES <= 57), 32, wd.ALPHANUMERIC).astype(np.uint8)


@dataclass(frozen=True)
class Language:
    """What the tasks need to know of a language: the number of its first source, and each source's count of all terms."""

    first: int
    wholes: np.ndarray


def share(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / whole)``, exact for counts below 2.9e14."""
    done, rest = np.divmod((count + 1) * _BILLION[0], whole)
    return 1 + done * _BILLION[1] + rest * _BILLION[1] // whole


def _share(count: str, whole: str) -> str:
    """The same in SQL."""
    scaled = f"({count} + 1) * {_BILLION[0]}L"
    return f"(1 + ({scaled} div {whole}) * {_BILLION[1]}L + ({scaled} % {whole}) * {_BILLION[1]}L div {whole})"


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _count_terms(groups: Broadcast):
    """Occurrences of each term, and documents with it, per language and source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.slices(batches, "text"):
            own = np.array([groups.value[g] for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)]).reshape(-1, 2)
            flat, starts = wd.split_words(batch["text"], LETTERS)
            codes, vocabulary = wd.distinct(flat)
            kinds = max(1, len(vocabulary))
            held, times = np.unique(np.repeat(np.arange(len(batch)), np.diff(starts)) * kinds + codes, return_counts=True)
            found, first, place = np.unique(own[held // kinds, 1] * kinds + held % kinds, return_index=True, return_inverse=True)
            counts = np.zeros(len(found), np.int64)
            np.add.at(counts, place, times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[held[first] // kinds, 0], pa.int32()), pa.array(found // kinds, pa.int32()), vocabulary.take(pa.array(found % kinds)).cast(pa.string()),
                 pa.array(counts), pa.array(np.bincount(place, minlength=len(found)))], ["lang_no", "source_no", "term", "n", "docs"])
    return run


def _corrections(source: np.ndarray, count: np.ndarray, times: np.ndarray, language: Language) -> np.ndarray:
    """Corrections of all pairs of a language's sources for the terms with these paths.

    ``source`` and ``count`` have a row for each path, in order and filled up
    with -1; ``times`` says how many terms have it.
    """
    size = len(language.wholes)
    none = share(np.zeros(size, np.int64), language.wholes)
    total, singles = np.zeros(size * size, np.int64), []
    held = source >= 0
    own = np.where(held, share(count, language.wholes[source]), 0)
    new = np.ones(source.shape, bool)
    new[1:] = np.logical_or.accumulate((source[1:] != source[:-1]) | (count[1:] != count[:-1]), axis=1)
    for depth in range(source.shape[1]):
        node = np.flatnonzero(new[:, depth])
        below = np.add.reduceat(times, node)[held[node, depth]]
        node = node[held[node, depth]]
        b, q = source[node, depth], own[node, depth]
        singles.append((b, q, below))
        for above in range(depth):
            a, p = source[node, above], own[node, above]
            for x, y, p_x, p_y in ((a, b, p, q), (b, a, q, p)):
                both = _excess(p_x, p_y) - _excess(p_x, none[y]) - _excess(none[x], p_y) + _excess(none[x], none[y])
                np.add.at(total, x * size + y, below * both)
    total = total.reshape(size, size)
    a, p, below = (np.concatenate(x) for x in zip(*singles, strict=True))
    for x in range(size):  # a source that holds a term, with all those taken as not holding it
        shares, place = np.unique(p[a == x], return_inverse=True)
        terms = np.zeros(len(shares), np.int64)
        np.add.at(terms, place, below[a == x])
        for low in range(0, len(shares), 1 + CELLS // size):
            held_by, times = shares[low:low + 1 + CELLS // size, None], terms[low:low + 1 + CELLS // size, None]
            total[x] += (times * (_excess(held_by, none) - _excess(none[x], none))).sum(0)
            total[:, x] += (times * (_excess(none, held_by) - _excess(none, none[x]))).sum(0)
    return total


def _grow(languages: Broadcast):
    """Build the branches of a task's paths, which come in order, and add up their corrections."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            bounds, held = np.asarray(batch["path"].offsets, np.int64), batch["path"].flatten()
            bounds, number = bounds - bounds[0], batch["lang_no"].to_numpy()
            source, count = (held.field(c).to_numpy().astype(np.int64) for c in ("source_no", "n"))
            times, start = batch["times"].to_numpy(), 0
            while start < len(batch):
                stop = int(np.searchsorted(number, number[start], "right"))
                language = languages.value[int(number[start])]
                longest = np.maximum.accumulate(np.diff(bounds[start:stop + 1])) * np.arange(1, stop - start + 1)
                stop = start + max(1, int(np.searchsorted(longest, CELLS, "right")))
                length = np.diff(bounds[start:stop + 1])
                filled = np.arange(length.max()) < length[:, None]
                grid = np.full((2, *filled.shape), -1, np.int64)
                grid[0][filled], grid[1][filled] = source[bounds[start]:bounds[stop]] - language.first, count[bounds[start]:bounds[stop]]
                found = _corrections(*grid, times[start:stop], language)
                total[language.first] = total.get(language.first, 0) + found
                start = stop
        for first, found in total.items():
            a, b = np.nonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(a + first, pa.int32()), pa.array(b + first, pa.int32()), pa.array(found[a, b])],
                                             ["source_no", "other_no", "value"])
    return run


def audit_sources(docs: DataFrame, work: Workspace, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``least_docs`` of its documents hold.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls there count as empty
    and other columns are ignored.  Terms are runs of ASCII letters, lower-cased,
    and non-ASCII characters.  Repeated rows count as documents of their own.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from
    1 by falling value, then by item:

    - part ``pair``: for every other source of the language, the divergence of ``source`` from it;
    - part ``term``: the ``top_terms`` terms whose share in the source exceeds that in the language by most.

    A source without terms is compared like others.  The sources must fit in
    memory, as each two of a language make a row of the result.
    """
    spark = docs.sparkSession
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), "text")
    found = sorted(rows.groupBy("lang", "source").count().collect(), key=lambda r: (r.lang, -r["count"], r.source))
    langs = {name: i for i, name in enumerate(dict.fromkeys(r.lang for r in found))}
    numbers = {(r.lang, r.source): (langs[r.lang], i) for i, r in enumerate(found)}
    counts = (rows.mapInArrow(_count_terms(spark.sparkContext.broadcast(numbers)), "lang_no int, source_no int, term string, n long, docs long")
              .groupBy("lang_no", "source_no", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = work.store(counts.groupBy("lang_no", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source_no", "n"))).alias("path"))
        .where(F.col("docs") >= least_docs).drop("docs"), "terms")

    kept = {r.lang_no: r["count"] for r in terms.groupBy("lang_no").count().collect()}
    held = terms.select("lang_no", "term", F.col("n").alias("n_lang"), F.inline("path"))
    sums = {r.source_no: r.n for r in held.groupBy("source_no").agg(F.sum("n").alias("n")).collect()}
    wholes = [max(1, sums.get(i, 0) + kept.get(langs[r.lang], 0)) for i, r in enumerate(found)]
    languages, facts = {}, []
    for lang, number in langs.items():
        own = [i for i, r in enumerate(found) if r.lang == lang]
        languages[number] = Language(own[0], np.array([wholes[i] for i in own], np.int64))
        whole = max(1, sum(sums.get(i, 0) for i in own) + kept.get(number, 0))
        facts += [(i, lang, found[i].source, wholes[i], whole, kept.get(number, 0)) for i in own]
    sources = spark.createDataFrame(facts, "source_no int, lang string, source string, whole long, whole_lang long, terms long")

    paths = (terms.groupBy("lang_no", "path").agg(F.count("*").alias("times"))
             .repartitionByRange("lang_no", "path").sortWithinPartitions("lang_no", "path"))
    corrections = (paths.mapInArrow(_grow(spark.sparkContext.broadcast(languages)), "source_no int, other_no int, value long")
                   .groupBy("source_no", "other_no").agg(F.sum("value").alias("value")))
    excess = "(({p} - {q}) * ({p} - {q}) div {q})"
    others = sources.select("lang", F.col("source_no").alias("other_no"), F.col("source").alias("item"), F.col("whole").alias("whole_other"))
    pairs = (sources.join(others, "lang").where("source_no != other_no")
             .withColumns({"p": F.expr(_share("0L", "whole")), "q": F.expr(_share("0L", "whole_other"))})
             .join(corrections, ["source_no", "other_no"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.expr(f"terms * {excess.format(p='p', q='q')} + coalesce(value, 0L)").alias("value")))
    # One row per source: the result holds the square of that.
    above = (held.join(F.broadcast(sources), "source_no")
             .withColumns({"p": F.expr(_share("n", "whole")), "q": F.expr(_share("n_lang", "whole_lang"))}).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(excess.format(p="p", q="q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(above.select("*", rank).where(F.col("rank") <= top_terms))


def audited_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare all sources of the documents, language by language."""
    return audit_sources(read(spark, tables_dir, "documents"), Workspace(spark, "source-divergence"))
