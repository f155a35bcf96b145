"""Language-model scores from context-tree weighting over bytes, with word statistics beside them.

The model predicts each byte from the bytes before it, as eight binary choices.
Like the words, bytes are looked at with A-Z lower-cased.
For every context of up to six bytes and every choice, a Krichevsky-Trofimov
estimate is made from the training texts.  Context-tree weighting then mixes
the estimates of all depths by how well each predicted the training texts; a
context that they don't hold leaves the choice to the shorter ones.

Contexts of up to two bytes are few, whatever the data, and every task has their
estimates.  The longer ones are dealt out by their last three bytes, so that a
task holds whole branches of the tree, and go back to the blocks of texts that
have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import words as wd
from sentiflow.llm.memory import lean
from sentiflow.llm.storage import Workspace, read

#: Distinct words or contexts of all blocks whose counts are summed in one task.
KEYS_PER_BUCKET = 600_000
#: Bytes of text in a block, and how many of them are looked at together.
BLOCK_BYTES, WINDOW = 8 << 20, 1 << 20
_GAP = 6  # the longest context; zero bytes after each text: its end, and clean contexts for the next one

_SPREAD = 0x9E3779  # odd, so that products modulo 2 ** 24 can be undone
_GATHER = pow(_SPREAD, -1, 1 << 24)


def _spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts, lower-cased, end to end with gaps between and before them, and where each text begins."""
    data, starts = wd.text_buffers(texts)
    lengths = np.diff(starts)
    begin = starts[:-1] + _GAP * np.arange(1, len(starts))
    spaced = np.zeros(len(data) + _GAP * len(starts), np.uint8)
    spaced[np.arange(len(data)) + np.repeat(begin - starts[:-1], lengths)] = wd.LOWER_CASE[data]
    return spaced, np.append(begin, len(spaced))


def _codes(spaced: np.ndarray) -> np.ndarray:
    """Each byte from the seventh on with the six before it, as one number.

    From the top: the last three bytes, spread over 24 bits, eight zeros, the
    fourth to sixth last byte, and the byte itself.
    """
    before = lambda k: spaced[_GAP - k:len(spaced) - k]
    last = before(3).astype(np.uint32) << 16 | before(2).astype(np.uint32) << 8 | before(1)
    codes = (last * np.uint32(_SPREAD) & 0xFFFFFF).astype(np.uint64)
    codes <<= np.uint64(16)
    for k in (4, 5, 6, 0):
        codes <<= np.uint64(8 if k != 4 else 0)
        codes |= before(k)
    return codes


def _short_codes(codes: np.ndarray) -> np.ndarray:
    """The last two bytes before each code's byte, and the byte."""
    last = (codes >> np.uint64(40)).astype(np.int64) * _GATHER & 0xFFFF
    return last << 8 | (codes & np.uint64(255)).astype(np.int64)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and how often each occurs; sorts ``values`` in place."""
    values.sort()
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _pack(values: np.ndarray) -> bytes:
    """Compressed: the first byte of every value, then the second and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Keys in order, as differences."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(shift)


def _choices(bytes_seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones seen at each of the 255 binary choices, from counts of the 256 bytes."""
    zeros, ones = (np.zeros((len(bytes_seen), 256)) for _ in range(2))
    for level in range(8):
        halves = bytes_seen.reshape(len(bytes_seen), 1 << level, 2, 128 >> level).sum(-1)
        zeros[:, 1 << level:2 << level], ones[:, 1 << level:2 << level] = halves[..., 0], halves[..., 1]
    return zeros, ones


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log block probability and next-bit probability of the KT estimator."""
    block = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)
    return block, (ones + 0.5) / (zeros + ones + 1)


def _mix(block: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability, and the weight of stopping here, given that of all longer contexts."""
    total = np.logaddexp(block, below) - np.log(2)
    return total, np.exp(block - np.log(2) - total)


def _sum_by(values: np.ndarray, key: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros((size, values.shape[1]))
    np.add.at(out, key, values)
    return out


def short_contexts(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a one at every choice after contexts of up to two bytes.

    ``codes`` are three bytes as one number with their ``counts``.  Returns the
    two-byte contexts seen, and a table with a row for each of them, then one
    for each of the 256 last bytes, for unseen pairs.  The table is in double
    precision: a choice made 20 million times and never otherwise is certain
    in single precision, and a text that departs from it would be impossible.
    """
    pairs, place = np.unique(codes >> 8, return_inverse=True)
    two = np.zeros((len(pairs), 256))
    np.add.at(two, (place, codes & 255), counts)
    one = _sum_by(two, pairs & 255, 256)
    choices = [_choices(x) for x in (two, one, one.sum(0, keepdims=True))]
    (block_two, one_two), (block_one, one_one), (block, bit) = (_estimate(*x) for x in choices)
    total, stop_one = _mix(block_one, _sum_by(block_two, pairs & 255, 256))
    _, stop = _mix(block, total.sum(0, keepdims=True))
    last = np.append(pairs & 255, np.arange(256))
    after_one = one_one[last]
    after_one[:len(pairs)] = np.where(sum(choices[0]) > 0, stop_one[last[:len(pairs)]] * after_one[:len(pairs)]
                                      + (1 - stop_one[last[:len(pairs)]]) * one_two, after_one[:len(pairs)])
    return pairs, np.where(sum(choices[1])[last] > 0, stop * bit + (1 - stop) * after_one, bit)


def code_scores(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log10 probability of each code's byte after its context.

    ``codes`` are distinct and in order, with their ``counts`` in training texts,
    and hold all codes with the same last three bytes before theirs.  ``pairs``
    and ``table`` come from ``short_contexts``.
    """
    keys, seen, up = [codes], [counts], []
    for longer in (0xFF00, 0xFFFF00, 0xFFFFFF00):  # contexts of five, four and three bytes
        shorter, place = np.unique(keys[0] & np.uint64(~longer & 0xFFFFFFFFFFFFFFFF), return_inverse=True)
        keys.insert(0, shorter)
        seen.insert(0, np.bincount(place, seen[0], len(shorter)))
        up.insert(0, place)
    short = _short_codes(keys[0])
    row = np.searchsorted(pairs, short >> 8)
    known = np.append(pairs, -1)[row] == short >> 8
    row = np.where(known, row, len(pairs) + (short >> 8 & 255))
    score = np.zeros(len(codes))
    for level in range(8):
        nodes, below = [], None
        for depth in range(3, -1, -1):
            prefix = keys[depth] >> np.uint64(8 - level)
            new = np.append(True, prefix[1:] != prefix[:-1])
            first, node = np.flatnonzero(new), np.cumsum(new) - 1
            times = np.add.reduceat(seen[depth], first)
            ones = np.add.reduceat(seen[depth] * (keys[depth] >> np.uint64(7 - level) & np.uint64(1)), first)
            total, one = _estimate(times - ones, ones)
            stop = np.ones(len(first))
            if below is not None:
                parent = node[up[depth][nodes[0][0]]]
                nodes[0] = (parent, *nodes[0][1:])
                total, stop = _mix(total, np.bincount(parent, below, len(first)))
            below = total
            nodes.insert(0, (first, node, times > 0, one, stop))
        first = nodes[0][0]
        one = table[row[first], 1 << level | (short[first] & 255) >> (8 - level)]
        times, ones = (np.add.reduceat(x, first) for x in (seen[0], seen[0] * (keys[0] >> np.uint64(7 - level) & np.uint64(1))))
        _, stop = _mix((times - ones) * np.log1p(-one) + ones * np.log(one), below)
        nodes[0] = (np.arange(len(first)), *nodes[0][1:])
        chance, rest = np.zeros(len(first)), np.ones(len(first))
        for parent, node, held, own, own_stop in nodes:
            stop = np.where(held, stop[parent], 1)
            chance, rest = chance[parent] + rest[parent] * stop * one[parent], rest[parent] * (1 - stop)
            one, stop = own, own_stop
        chance = (chance + rest * one)[node]
        score += np.log10(np.where(codes >> np.uint64(7 - level) & np.uint64(1), chance, 1 - chance))
    return score.astype(np.float32)


def _windows(spaced: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The codes of all texts, some at a time, with the number of codes before them."""
    for low in range(0, len(spaced) - _GAP, WINDOW):
        yield low, _codes(spaced[low:low + WINDOW + _GAP])


def text_scores(texts: pa.Array, codes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Log10 probability of each text and its end, from the scores of all its codes."""
    spaced, begin = _spaced(texts)
    first, end, score = begin[:-1] - _GAP, begin[1:] - 2 * _GAP + 1, np.zeros(len(texts))
    for low, window in _windows(spaced):
        found, place = np.unique(window, return_inverse=True)
        each = scores[np.minimum(np.searchsorted(codes, found), len(codes) - 1)].astype(np.float64)[place]
        total = np.concatenate([[0], np.cumsum(each)])
        inside = lambda at: np.clip(at - low, 0, len(window))
        score += total[inside(end)] - total[inside(first)]
    return score


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes in order, the number of each word in that list, and where each text's words begin."""
    flat, starts = wd.split_words(texts, wd.LOWER_CASE)
    codes, vocabulary = wd.distinct(flat)
    hashes, place = np.unique(wd.hash_words(vocabulary), return_inverse=True)
    return hashes, place[codes] if len(codes) else np.zeros(0, np.int64), starts


def _count_codes(texts: pa.Array, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of all texts and their ends, in order, with their counts in those not held out."""
    spaced, begin = _spaced(texts)
    times = np.repeat(np.where(held, 0, 1).astype(np.int8), np.diff(begin))
    for k in range(1, _GAP):
        times[begin[1:] - 2 * _GAP + k] = -1  # the gap after a text's end
    codes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, window in _windows(spaced):
        for kind in (0, 1):
            found, seen = _distinct(window[times[low:low + WINDOW] == kind])
            codes.append(found)
            counts.append(seen * kind)
    codes, counts = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.add.reduceat(counts, first).astype(np.uint32) if len(first) else counts.astype(np.uint32)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the rows in blocks, with the word and context counts of each block's training texts."""
    for number, batch in enumerate(wd.slices(batches, "text", BLOCK_BYTES)):
        data, bounds = wd.text_buffers(batch["text"])
        hashes, place, starts = _word_hashes(batch["text"])
        held = batch["held_out"].to_numpy(zero_copy_only=False)
        counts = np.bincount(place, np.repeat(~held, np.diff(starts)), minlength=len(hashes)).astype(np.uint32)
        codes, times = _count_codes(batch["text"], held)
        short, place = np.unique(_short_codes(codes), return_inverse=True)
        columns = {
            "block": pa.array([TaskContext.get().partitionId() << 32 | number]),
            "doc_id": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "held_out": pa.array([held.tolist()], pa.list_(pa.bool_())),
            "text": pa.array([_pack(data)]), "lengths": pa.array([_pack(np.diff(bounds))]),
            "texts": pa.array([int((~held).sum())]), "trained": pa.array([int(counts.sum(dtype=np.int64))]),
            "n_words": pa.array([len(hashes)]), "words": pa.array([_pack_keys(hashes)]), "counts": pa.array([_pack(counts)]),
            "n_codes": pa.array([len(codes)]), "codes": pa.array([_pack_keys(codes)]), "times": pa.array([_pack(times)]),
            "short": pa.array([short.astype(np.uint32).tobytes()]),
            "short_times": pa.array([np.bincount(place, times, len(short)).astype(np.uint32).tobytes()])}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


_BLOCKS = ("block long, doc_id array<long>, held_out array<boolean>, text binary, lengths binary, texts long, trained long, "
           "n_words long, words binary, counts binary, n_codes long, codes binary, times binary, short binary, short_times binary")


def _add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of short contexts summed over a task's blocks."""
    codes, times = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        codes = np.concatenate([codes, *(np.frombuffer(c.as_buffer(), np.uint32) for c in batch["short"])])
        times = np.concatenate([times, *(np.frombuffer(c.as_buffer(), np.uint32) for c in batch["short_times"])])
        codes, place = np.unique(codes, return_inverse=True)
        times = np.bincount(place, times, minlength=len(codes)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(times)], ["code", "n"])


def train(blocks: DataFrame) -> tuple:
    """Estimates for short contexts; at most 2 ** 24 counts reach the driver, whatever the data."""
    counted = (blocks.select("short", "short_times").mapInArrow(_add_codes, "code long, n long")
               .groupBy("code").agg(F.sum("n").alias("n")).where("n > 0").toArrow())
    return short_contexts(counted["code"].to_numpy(), counted["n"].to_numpy())


def _deal(buckets: int):
    """Cut each block's keys, the second column, and their counts into ranges of keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, counts in zip(batch[0].to_pylist(), batch[1], batch[2], strict=True):
                keys, counts = _unpack_keys(keys), _unpack(counts, np.uint32)
                cuts = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
                filled = np.flatnonzero(np.diff(cuts))
                pieces = [slice(cuts[k], cuts[k + 1]) for k in filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), pa.array([block] * len(filled), pa.int64()),
                     pa.array([_pack_keys(keys[x]) for x in pieces], pa.binary()), pa.array([_pack(counts[x]) for x in pieces], pa.binary())],
                    ["bucket", "block", "keys", "counts"])
    return run


def _dealt(blocks: DataFrame, keys: str, counts: str) -> GroupedData:
    size = blocks.agg(F.sum(f"n_{keys}")).first()[0] or 0
    return blocks.select("block", keys, counts).mapInArrow(
        _deal(1 + size // KEYS_PER_BUCKET), "bucket int, block long, keys binary, counts binary").groupBy("bucket")


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a bucket, their summed counts, the place of each block's keys there, and where to cut these."""
    keys = [_unpack_keys(k) for k in table["keys"]]
    counts = np.concatenate([_unpack(c, np.uint32) for c in table["counts"]])
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, counts, len(found)), place, np.cumsum([len(k) for k in keys])[:-1]


def _total(table: pa.Table) -> pa.Table:
    """The training count of each word of a bucket, given back to every block that has the word."""
    _, total, place, cuts = _summed(table)
    known = np.zeros(table.num_rows, np.int64)
    known[0] = int((total > 0).sum())
    back = [_pack(b) for b in np.split(total.astype(np.uint64)[place], cuts)]
    return pa.table({"bucket": table["bucket"], "block": table["block"], "totals": pa.array(back, pa.binary()), "known": known})


def _predict(model: Broadcast):
    """The score of each code of a bucket, given back to every block that has the code."""
    def run(table: pa.Table) -> pa.Table:
        codes, total, place, cuts = _summed(table)
        scores = code_scores(codes, total, *model.value) if len(codes) else np.zeros(0, np.float32)
        back = [_pack(b) for b in np.split(scores[place], cuts)]
        return pa.table({"bucket": pc.subtract(-1, table["bucket"]).cast(pa.int32()), "block": table["block"], "totals": pa.array(back, pa.binary())})
    return run


_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
           "score double, bits_per_byte double")


def _score(tokens: int, kinds: int, texts: int):
    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        bucket = found["bucket"].to_numpy()  # words from 0 up, codes from -1 down
        order = np.argsort(np.abs(bucket + 0.5), kind="stable")
        count = np.concatenate([np.zeros(0, np.uint64), *(_unpack(found["totals"][int(i)], np.uint64) for i in order if bucket[i] >= 0)])
        scores = np.concatenate([_unpack(found["totals"][int(i)], np.float32) for i in order if bucket[i] < 0])
        codes = _unpack_keys(block["codes"][0])
        column = {name: block[name].combine_chunks().flatten() for name in ("doc_id", "held_out")}
        size, data = _unpack(block["lengths"][0], np.int64), _unpack(block["text"][0], np.uint8)
        texts_of = pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(np.append(0, np.cumsum(size))), pa.py_buffer(data)])
        _, place, starts = _word_hashes(texts_of)
        seen = count[place] if len(place) else np.zeros(0)
        end = np.log10((texts + 1) / (tokens + kinds + 1))
        base = wd.sums_between(np.log10((seen + 1) / (tokens + kinds + 1)), starts) + end
        score = text_scores(texts_of, codes, scores)
        return pa.table({
            "doc_id": column["doc_id"], "held_out": column["held_out"], "n_tokens": np.diff(starts) + 1,
            "n_known": wd.sums_between((seen > 0).astype(np.int64), starts) + (texts > 0),
            "train_tokens": np.full(len(base), tokens), "base_score": base, "score": score,
            "bits_per_byte": -score / np.log10(2) / (size + 1)})
    return run


def score_texts(docs: DataFrame, work: Workspace, held_out: str) -> DataFrame:
    """Learn from the rows of ``docs`` that are not held out, and score the whole text of every row.

    ``docs`` needs ``doc_id`` and ``text``; ``held_out`` is an SQL condition
    (null counts as false).  Other columns are ignored; a null text counts as
    empty.  Tokens of the word statistics are lower-cased runs without ASCII
    white space, then one end per text.  Returns one row per row:

    - ``doc_id``, ``held_out``, ``n_tokens``, and ``n_known``, the tokens that training texts hold;
    - ``train_tokens``: tokens of all training texts;
    - ``base_score``: log10 probability by word counts with one added to each;
    - ``score``: log10 probability of the lower-cased text by the byte model, and ``bits_per_byte``, its code length with the end.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    blocks = work.store(rows.mapInArrow(lean(_read_blocks), _BLOCKS), "blocks")
    model = docs.sparkSession.sparkContext.broadcast(train(blocks))
    size = blocks.agg(F.sum("texts").alias("texts"), F.sum("trained").alias("words")).first()
    totals = work.store(_dealt(blocks, "words", "counts").applyInArrow(
        lean(_total), "bucket int, block long, totals binary, known long"), "totals")
    scores = _dealt(blocks, "codes", "times").applyInArrow(lean(_predict(model)), "bucket int, block long, totals binary")
    texts = size.texts or 0
    kinds = (totals.agg(F.sum("known")).first()[0] or 0) + (texts > 0)
    words = size.words or 0
    return (blocks.select("block", "doc_id", "held_out", "text", "lengths", "codes").groupBy("block")
            .cogroup(totals.select("bucket", "block", "totals").union(scores).groupBy("block"))
            .applyInArrow(lean(_score(words + texts, kinds, texts)), _SCORES))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of about six sevenths of them."""
    return score_texts(read(spark, tables_dir, "documents"), Workspace(spark, "context-tree"),
                       "pmod(crc32(cast(cast(doc_id as string) as binary)), 7) = 2")
