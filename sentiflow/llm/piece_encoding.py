"""SentencePiece encoding and decoding of whole texts for merge-type vocabularies.

A word starts as single characters.  An agenda holds its adjacent pairs that form
a piece, ordered by the piece's score; the best pair is merged, and the pairs it
forms with its neighbours take its place on the agenda.  Pieces never reach over
the start of a word, so a task merges the distinct words of a batch side by side,
one pair in each word at a time.  The ids are checked there against the
``sentencepiece`` library.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as format_pb2

from sentiflow.llm import words as wd
from sentiflow.llm.storage import read

#: What stands for a space in pieces.
SPACE = "▁"
#: Words merged side by side, and the characters of the longest of them.
SIDE_BY_SIDE, LONGEST = 4096, 40
#: Words that a Python worker remembers as checked.
CHECKED = 200_000

_NEVER = np.iinfo(np.int32).max  # the place on the agenda of a pair that forms no piece


def gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[bounds[i]:bounds[i + 1]]`` for each i of ``chosen``, end to end, and their bounds."""
    length = np.diff(bounds)[chosen]
    ends = np.concatenate([[0], np.cumsum(length)])
    return values[np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends[:-1], length)], ends


class PieceEncoder:
    """Ids as the library gives them, without begin and end ids and without sampling."""

    def __init__(self, model: bytes):
        spec = format_pb2.ModelProto.FromString(model)
        rules, kinds = spec.normalizer_spec, format_pb2.ModelProto.SentencePiece
        pieces = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        special = {p.type for p in spec.pieces} - {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}
        if (spec.trainer_spec.model_type != format_pb2.TrainerSpec.BPE or rules.precompiled_charsmap or special
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or not spec.trainer_spec.byte_fallback or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)):
            raise ValueError("only merge-type models that keep texts as they are and have a piece for every byte are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._bytes = np.array([i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE], np.int32)
        # A character without a piece is a symbol of its own, numbered after all pieces.
        self._pieces = len(spec.pieces)
        self._symbol = np.arange(self._pieces, self._pieces + 0x110000, dtype=np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = i
        single = lambda part: pieces.get(part, self._pieces + ord(part) if len(part) == 1 else None)
        pairs = [(single(p[:k]), single(p[k:]), i) for p, i in pieces.items() for k in range(1, len(p))]
        left, right, made = np.array([p for p in pairs if None not in p], np.int64).reshape(-1, 3).T
        _, place = np.unique([-p.score for p in spec.pieces], return_inverse=True)
        order = np.argsort(left << 32 | right)
        self._pairs, self._made = np.append((left << 32 | right)[order], -1), made[order].astype(np.int32)
        self._place = np.append(place[self._made], _NEVER).astype(np.int32)
        self._known = pa.array([], pa.large_string())

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each pair among those that form a piece, or the number after the last."""
        pair = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self._pairs[:-1], pair)
        return np.where(self._pairs[found] == pair, found, len(self._made))

    @functools.cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        """Place on the agenda and merged piece of every pair that forms one."""
        return dict(zip(self._pairs[:-1].tolist(), zip(self._place[:-1].tolist(), self._made.tolist(), strict=True), strict=True))

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The symbols left of one word, whose agenda is a heap."""
        symbols, end = symbols.tolist(), len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs, agenda = self._by_pair, []

        def add(left: int, right: int) -> None:
            if 0 <= left and right < end and (found := pairs.get(symbols[left] << 32 | symbols[right])):
                heapq.heappush(agenda, (found[0], left, symbols[left], symbols[right], found[1]))

        for k in range(end - 1):
            add(k, k + 1)
        while agenda:
            _, left, *pair, made = heapq.heappop(agenda)
            right = after[left]
            if right == end or pair != [symbols[left], symbols[right]]:
                continue  # one of the two has since become part of another piece
            symbols[left], symbols[right], after[left] = made, -1, after[right]
            if after[left] < end:
                before[after[left]] = left
            add(before[left], left)
            add(left, after[left])
        return np.array([s for s in symbols if s >= 0], np.int32)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """The symbols left of words of one row each, which are filled up with -1."""
        done, rows = np.full_like(symbols, -1), np.arange(len(symbols))
        place = self._place[self._find(symbols[:, :-1], symbols[:, 1:])]
        columns = np.arange(symbols.shape[1])
        while len(rows):
            at = place.argmin(1)
            going = place[np.arange(len(rows)), at] < _NEVER
            done[rows[~going]] = symbols[~going]
            symbols, place, rows, at = symbols[going], place[going], rows[going], at[going]
            own = np.arange(len(rows))
            made = self._made[self._find(symbols[own, at], symbols[own, at + 1])]
            moved = columns[None, :-1] > at[:, None]  # what stands behind the pair moves up by one
            symbols[:, :-1] = np.where(moved, symbols[:, 1:], symbols[:, :-1])
            place[:, :-1] = np.where(moved[:, :-1], place[:, 1:], place[:, :-1])
            symbols[:, -1], place[:, -1] = -1, _NEVER
            symbols[own, at] = made
            place[own, at] = self._place[self._find(made, symbols[own, at + 1])]
            held = at > 0
            place[own[held], at[held] - 1] = self._place[self._find(symbols[own[held], at[held] - 1], made[held])]
        return done

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the bounds of each; spaces are still marked by spaces."""
        data, _ = wd.text_buffers(words)
        symbols = self._symbol[np.frombuffer(data.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)]
        length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(length)])
        parts, owners, order = [], [], np.argsort(length, kind="stable")
        sizes = np.minimum(length[order], LONGEST + 1)
        for low, high in ((1, 6), (7, 9), (10, 13), (14, 20), (21, LONGEST)):
            similar = order[np.searchsorted(sizes, low):np.searchsorted(sizes, high, "right")]
            for at in range(0, len(similar), SIDE_BY_SIDE):
                own = similar[at:at + SIDE_BY_SIDE]
                place = starts[own][:, None] + np.arange(high + 1)
                merged = self._merge(np.where(np.arange(high + 1) < length[own][:, None], symbols[np.minimum(place, len(symbols) - 1)], -1))
                left = merged >= 0
                parts.append(merged[left])
                owners.append(np.repeat(own, left.sum(1)))
        for k in order[np.searchsorted(sizes, LONGEST, "right"):]:
            parts.append(self._merge_long(symbols[starts[k]:starts[k + 1]]))
            owners.append(np.full(len(parts[-1]), k))
        ids, owner = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (parts, owners))
        order = np.argsort(owner, kind="stable")
        ids, owner = ids[order], owner[order]
        if len(without := np.flatnonzero(ids >= self._pieces)):
            as_bytes = [self._bytes[list(chr(c).encode())] for c in ids[without] - self._pieces]
            times = np.ones(len(ids), np.int64)
            times[without] = [len(b) for b in as_bytes]
            filled = np.repeat(ids >= self._pieces, times)
            ids, owner = np.repeat(ids, times), np.repeat(owner, times)
            ids[filled] = np.concatenate(as_bytes)
        return ids.astype(np.int32), np.searchsorted(owner, np.arange(len(words) + 1))

    def _check(self, words: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Compare the ids of words not seen before with what the library gives."""
        new = np.flatnonzero(~pc.is_in(words, self._known).to_numpy(zero_copy_only=False))
        # The library puts a space before each text, and gives nothing for an empty one.
        own = [w[1:] for w in words.take(pa.array(new)).to_pylist()]
        new, own = new[[w != "" for w in own]], [w for w in own if w]
        given = self.library.encode(own, num_threads=1) if own else []
        flat = np.fromiter(chain.from_iterable(given), np.int32)
        if not np.array_equal(flat, gather(ids, bounds, new)[0]):
            raise ValueError("a word's ids differ from those that the library gives")
        if len(words) + len(self._known) > CHECKED:
            self._known = words
        else:
            self._known = pa.concat_arrays([self._known, words.take(pa.array(new))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each; a null or empty text has none."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
        data, starts = wd.text_buffers(texts)
        blank = data == 32
        first = blank & ~np.append(False, blank[:-1])
        first[starts[:-1][np.diff(starts) > 0]] = True
        cuts = np.append(np.flatnonzero(first), len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        codes, vocabulary = wd.distinct(words)
        ids, bounds = self.encode_words(vocabulary)
        self._check(vocabulary, ids, bounds)
        flat, ends = gather(ids, bounds, codes)
        return flat, ends[np.searchsorted(cuts[:-1], starts)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids."""
        lists = ids.tolist()
        return self.library.decode([lists[i:j] for i, j in pairwise(bounds.tolist())], num_threads=1) if len(bounds) > 1 else []


@functools.lru_cache(maxsize=1)
def load(model: bytes) -> PieceEncoder:
    """One encoder per Python worker."""
    return PieceEncoder(model)


def _encode(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(model.value)
        for batch in wd.slices(batches, "text"):
            ids, bounds = encoder.encode(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(bounds.astype(np.int32), ids), pa.array(encoder.decode(ids, bounds), pa.string())],
                ["doc_id", "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``; other columns are ignored) and decode it again.

    Returns one row per row: ``doc_id``, ``ids`` (array of int) and ``decoded``,
    the text of these ids.  A null or empty text has no ids.
    """
    with open(model_file, "rb") as file:  # under a MB, whatever the data
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(_encode(model), "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of every document's ids in the 32k merge-type vocabulary, and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = encode_texts(read(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
