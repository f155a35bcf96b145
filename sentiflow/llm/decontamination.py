"""Finding benchmark items inside documents, also when a few characters differ.

An item of n characters may differ in k of them.  If it is cut into k + 1
pieces, a passage within that error budget holds at least one piece unchanged.
All pieces are searched for at once; where one is found, Myers' bit-parallel
algorithm gives the edit distance between the item and the text round it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import words as wd
from sentiflow.llm.memory import lean
from sentiflow.llm.storage import read

#: Benchmark text searched for in one pass over the documents; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20


def plain(texts: pa.Array) -> list[str]:
    """Texts as lower-case words of letters, digits and non-ASCII characters, one space apart."""
    flat, starts = wd.split_words(texts, wd.ALPHANUMERIC)
    lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), flat)
    return pc.binary_join(lists, pa.scalar(" ", flat.type)).to_pylist()


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where that part ends first."""
    full = (1 << len(item)) - 1
    top = 1 << len(item) - 1
    holds: dict[str, int] = {}
    for i, c in enumerate(item):
        holds[c] = holds.get(c, 0) | 1 << i
    more, less, distance = full, 0, len(item)
    best = distance, 0
    for end, c in enumerate(text, 1):
        equal = holds.get(c, 0)
        down = equal | less
        across = (((equal & more) + more) ^ more) | equal
        up, down_across = less | (full & ~(across | more)), more & across
        distance += bool(up & top) - bool(down_across & top)
        up, down_across = up << 1 & full, down_across << 1 & full
        more, less = down_across | (full & ~(down | up)), up & down
        best = min(best, (distance, end))
    return best


class Finder:
    """Searches texts for benchmark items; ``errors`` is the share of an item's characters that may differ.

    An item too short for any error only counts as whole words.
    """

    def __init__(self, items: list[tuple[int, str]], errors: float):
        budgets = [(i, t, int(len(t) * errors)) for i, t in items if t]
        self.items = [(i, t if budget else f" {t} ", budget) for i, t, budget in budgets]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * p // (budget + 1) for p in range(budget + 2)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(text[start:stop], []).append((number, stop))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Item, end of the passage and distance for each item in ``text``, at its closest place."""
        size, text = len(text), f" {text} "
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, places in self.pieces.iter(text) if len(self.pieces) else ():
            for number, stop in places:
                _, item, budget = self.items[number]
                start = last + 1 - stop
                if (number, start) in tried or best.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                low = max(0, start - budget)
                distance, end = closest(item, text[low:max(0, start + len(item) + budget)])
                if distance <= budget:
                    best[number] = min(best.get(number, (distance, low + end)), (distance, low + end))
        return [(self.items[n][0], min(size, end - (1 if self.items[n][2] else 2)), distance) for n, (distance, end) in sorted(best.items())]


_FINDERS: dict[int, Finder] = {}


def _finder(shared: Broadcast) -> Finder:
    """One finder per Python worker and benchmark block."""
    if shared.value[0] not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[shared.value[0]] = Finder(*shared.value[1:])
    return _FINDERS[shared.value[0]]


def _blocks(benchmark: DataFrame, errors: float) -> list[Broadcast]:
    """The benchmark in blocks of bounded size, each sent to the executors."""
    rows = benchmark.select("item_id", "text").where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text") + 50).alias("n")).first().n or 0
    count = 1 + size // BLOCK_BYTES
    context, blocks = benchmark.sparkSession.sparkContext, []
    for k in range(count):
        block = rows.where(F.expr(f"pmod(xxhash64(item_id, text), {count}) = {k}")).toArrow()
        items = sorted(set(zip(block["item_id"].to_pylist(), plain(block["text"].combine_chunks()), strict=True)), key=str)
        blocks.append(context.broadcast((hash((k, errors, *items)), items, errors)))
    return blocks


def _search(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(shared)
        for batch in wd.slices(batches, "text"):
            found = [(d, *hit) for d, text in zip(batch["doc_id"].to_pylist(), plain(batch["text"]), strict=True)
                     for hit in finder.find(text)]
            columns = zip(*found, strict=True) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "end", "distance"])
    return lean(run)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, errors: float = 0.05) -> DataFrame:
    """Every document and benchmark item where the document holds the item within the error budget.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    (long) and ``text``; other columns are ignored.  Case, punctuation and
    white space don't matter.  Returns ``doc_id``, ``item_id``, ``distance`` (in
    characters) and ``end`` (characters of the document's plain text up to the
    end of the closest passage), once per row of ``docs`` and item.  Null and
    empty texts match nothing.
    """
    rows = docs.select("doc_id", "text")
    return reduce(DataFrame.union, (rows.mapInArrow(_search(b), "doc_id long, item_id long, end long, distance long")
                                    for b in _blocks(benchmark, errors)))


def _clean(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(shared)
        for batch in wd.slices(batches, "text"):
            yield batch.filter(pa.array([not finder.find(t) for t in plain(batch["text"])], pa.bool_()))
    return lean(run)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, errors: float = 0.05) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no benchmark item within the error budget."""
    return reduce(lambda rows, block: rows.mapInArrow(_clean(block), docs.schema), _blocks(benchmark, errors), docs)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents with at most 5 % of their characters changed."""
    return find_benchmark_items(*(read(spark, tables_dir, t) for t in ("documents", "benchmark")))
