"""Byte-level BPE tokenizers read from a ``tokenizers`` JSON file."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import regex
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession

#: Pre-token pattern of byte-level BPE files with ``use_regex``.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_symbol() -> dict[str, int]:
    """The printable symbol that stands for each byte in the file's vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokenizer:
    """Gives the ids that the ``tokenizers`` library gives without added special tokens.

    Strings of added tokens inside a text become those tokens, as is that
    library's default.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, symbols = spec["model"], _byte_of_symbol()
        vocabulary = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        joined = ["".join(m) for m in merges]
        plain = (spec.get("pre_tokenizer") or {}) | {"trim_offsets": None}
        if (model["type"] != "BPE" or spec.get("normalizer") or any(model.get(k) for k in ("dropout", "ignore_merges"))
                or plain != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": None, "use_regex": True}
                or [vocabulary[t] for t in joined] != sorted(vocabulary[t] for t in joined)):
            raise ValueError("only byte-level BPE files with ids in merge order are supported")
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if token not in self.added}
        self._bpe = tiktoken.Encoding("file", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=self.added)
        self._find = regex.compile(PRE_TOKENS).findall
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split

    def encode(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    def pre_tokens(self, text: str) -> list[str]:
        """The pieces of ``text`` that are encoded independently of each other."""
        if not any(token in text for token in self.added):
            return self._find(text)
        return [p for part in self._cut(text) for p in ([part] if part in self.added else self._find(part))]


def share(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file on the driver and send its text, a few MB whatever the data, to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """One tokenizer per Python worker."""
    return Tokenizer(definition)
