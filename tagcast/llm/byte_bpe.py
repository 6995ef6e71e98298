"""Byte-level BPE over texts of any length, by a tree of encoded halves.

A text is cut in halves until a part is short, the parts are encoded, and
neighbours are joined. Only tokens near the cut can differ from those of the
whole text, so a join encodes a window around the cut again. The window grows
until both of its ends are settled: places where a word ends and white space
begins, which the split pattern never crosses. Tokens outside it are final.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagcast.llm.workers import kept_by_worker

# The published split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 1 << 14
ROWS_AT_ONCE = 256

# The white space of Unicode.
_BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# White space after a word, or the last blank of a run before a word.
_SETTLED = re.compile(f"(?<=[^{_BLANKS}])(?=[{_BLANKS}])|(?<=[{_BLANKS}])(?=[{_BLANKS}][^{_BLANKS}])")


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file, given as its bytes, with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class ByteBpe:
    """Encoder and decoder for tokens whose ids tell in which order they are merged."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._width = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._width[rank] = len(token)
        self._leaf = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text, each match of the split pattern encoded by itself."""
        return self._encode(text, 0, len(text))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, joined up a tree of halves."""
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self._leaf:
            return self._window(text[start:end])
        cut = (start + end) // 2
        left, right = self._encode(text, start, cut), self._encode(text, cut, end)
        if _SETTLED.match(text, cut, min(cut + 2, end)):
            return np.concatenate([left, right])
        low, high = self._settled_before(text, start, cut), self._settled_after(text, cut, end)
        kept = len(left) - self._tokens(left[::-1], len(text[low:cut].encode()))
        passed = self._tokens(right, len(text[cut:high].encode()))
        return np.concatenate([left[:kept], self._window(text[low:high]), right[passed:]])

    def _window(self, text: str) -> np.ndarray:
        # A run of blanks is one match of the pattern; long runs overflow the regex engine's stack.
        if len(text) > self._leaf and not text.strip(_BLANKS):
            return np.array(self._bpe._encode_single_piece(text), dtype=np.int32)
        return np.array(self._bpe.encode_ordinary(text), dtype=np.int32)

    def _tokens(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first tokens make up ``n_bytes``."""
        return int(np.searchsorted(np.cumsum(self._width[ids[:n_bytes]]), n_bytes, side="left")) + 1 if n_bytes else 0

    @staticmethod
    def _settled_before(text: str, start: int, cut: int) -> int:
        reach = 32
        while True:
            low = max(start, cut - reach)
            if places := [found.start() for found in _SETTLED.finditer(text, low, cut)]:
                return places[-1]
            if low == start:
                return start
            reach *= 4

    @staticmethod
    def _settled_after(text: str, cut: int, end: int) -> int:
        reach = 32
        while True:
            high = min(end, cut + reach)
            if place := _SETTLED.search(text, cut + 1, high):
                return place.start()
            if high == end:
                return end
            reach *= 4


def _tokenizer(name: str) -> ByteBpe:
    path = SparkFiles.get(name)

    def load() -> ByteBpe:
        with open(path, "rb") as ranks:
            return ByteBpe(read_ranks(ranks.read()))

    return kept_by_worker(("ranks", path), load)


def encode_documents(documents: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (the bytes that they stand for).

    ``rank_file`` is a path that the driver can read; Spark ships the file to
    the executors. Null and empty texts give no tokens. Columns of these two
    names are replaced; all others, and repeated rows, pass unchanged.
    """
    context = documents.sparkSession.sparkContext
    context.addFile(rank_file)
    name = rank_file.rstrip("/").rpartition("/")[2]
    kept = documents.drop("token_ids", "decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False), False),
                           T.StructField("decoded", T.BinaryType(), False)])

    def encode(batches):
        bpe = _tokenizer(name)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids = [bpe.encode(value or "") for value in part.column(text).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                decoded = pa.array(map(bpe.decode, ids), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, decoded],
                                                 names=[*part.schema.names, "token_ids", "decoded"])

    return kept.mapInArrow(encode, schema)
