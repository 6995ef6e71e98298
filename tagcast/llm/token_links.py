"""Which tokens of two tokenizers stand for the same bytes, and how usual each such pair is.

Tokens and the bytes that they cover form a sparse incidence matrix for each
tokenizer. The product of one with the other turned links tokens that share
bytes. Where tokens of both end at the same byte, a group ends; incidence with
the groups is a sparse matrix too, whose product links tokens of one group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagcast.llm.byte_bpe import ByteBpe
from tagcast.llm.workers import kept_by_worker
from tagcast.session import stage_table

# Pairs whose counts every task holds, the most usual ones; all others are looked up by a join.
KNOWN_PAIRS = 1_000_000
ROWS_AT_ONCE = 128
# Pairs that a task counts before it hands them on.
COUNTED_PAIRS = 4_000_000


@dataclass
class Incidence:
    """A sparse matrix of ones by rows: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, sizes: np.ndarray) -> Incidence:
        """Row i covers the next ``sizes[i]`` columns."""
        starts = np.r_[0, np.cumsum(sizes)]
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def turned(self) -> Incidence:
        """The matrix with rows and columns exchanged."""
        order = np.argsort(self.columns, kind="stable")
        return Incidence(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))], self.rows()[order], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the entries of the product, row by row.

        Every entry of a row brings the whole row of ``other`` that it names;
        equal columns add up. Columns must ascend along a row's entries, as
        those of texts do.
        """
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.starts[self.columns] - ends + sizes, sizes)
        rows, columns = np.repeat(self.rows(), sizes), other.columns[places]
        first = np.flatnonzero(np.r_[len(rows) > 0, (np.diff(rows) != 0) | (np.diff(columns) != 0)][:len(rows)])
        return rows[first], columns[first], np.diff(np.r_[first, len(rows)])


def overlaps(a_widths: np.ndarray, b_widths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many; both tokenizers cover the same bytes."""
    return Incidence.of_runs(a_widths).times(Incidence.of_runs(b_widths).turned())


def groups(a_widths: np.ndarray, b_widths: np.ndarray) -> tuple[Incidence, Incidence]:
    """For both tokenizers the groups by tokens: a group ends where tokens of both do."""
    a_ends, b_ends = np.cumsum(a_widths), np.cumsum(b_widths)
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return tuple(Incidence.of_runs(np.diff(np.r_[0, np.searchsorted(ends, cuts, side="right")])) for ends in (a_ends, b_ends))


def group_links(a_groups: Incidence, b_groups: Incidence) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens of the same group. Their number is the product of both sides of a group."""
    a, b, _ = a_groups.turned().times(b_groups)
    return a, b


class Pieces:
    """Encoder for a piece model, and the bytes of its tokens."""

    def __init__(self, model_file: str):
        self._model = SentencePieceProcessor(model_file=model_file)
        names = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self.tokens = [bytes([int(name[3:5], 16)]) if self._model.is_byte(number) else name.replace("▁", " ").encode() for number, name in enumerate(names)]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the model puts a space before it."""
        return np.array(self._model.encode(text, num_threads=1), np.int32)


def byte_level_tokens(vocabulary: str) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary file in JSON, which writes bytes without a visible character as later ones."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    byte_of = {chr(byte): byte for byte in visible}
    byte_of |= {chr(256 + number): byte for number, byte in enumerate(sorted(set(range(256)) - set(visible)))}
    content = json.loads(vocabulary)
    special = {token["id"] for token in content["added_tokens"]}
    return {bytes(byte_of[char] for char in token): number for token, number in content["model"]["vocab"].items() if number not in special}


class Tokenizers:
    """Both tokenizers: A by a byte-level vocabulary, B by a piece model."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as vocabulary:
            ranks = byte_level_tokens(vocabulary.read())
        self.a, self.b = ByteBpe(ranks), Pieces(piece_file)
        self.a_widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_widths[list(ranks.values())] = [len(token) for token in ranks]
        self.b_widths = np.array([len(token) for token in self.b.tokens])
        # Decimal ids with the sign that follows them: inside a side, after it.
        self.signed = [f"{number}{sign}" for number in range(len(self.a_widths)) for sign in ",|"]
        self.signed += [f"{number}{sign}" for number in range(len(self.b_widths)) for sign in ",;"]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text; none if the tokens of either do not spell exactly that."""
        if text:
            a, b, data = self.a.encode(f" {text}"), self.b.encode(text), f" {text}".encode()
            if self.a.decode(a) == data == b"".join(map(self.b.tokens.__getitem__, b.tolist())):
                return a, b
        return np.empty(0, np.int32), np.empty(0, np.int32)


def _tokenizers(byte_name: str, piece_name: str) -> Tokenizers:
    paths = SparkFiles.get(byte_name), SparkFiles.get(piece_name)
    return kept_by_worker(("tokenizers", *paths), lambda: Tokenizers(*paths))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]).astype(np.int32), np.concatenate([np.empty(0, np.int32), *values]))


class _Part:
    """The tokens of a few documents, one after the other, with their links."""

    def __init__(self, a: pa.ListArray, b: pa.ListArray, tokenizers: Tokenizers):
        self.a, self.b, self.tokenizers = a.flatten().to_numpy(), b.flatten().to_numpy(), tokenizers
        self.a_ends, self.b_ends = (np.r_[0, np.cumsum(side.value_lengths().to_numpy())] for side in (a, b))
        self.widths = tokenizers.a_widths[self.a], tokenizers.b_widths[self.b]
        a_links, b_links, _ = overlaps(*self.widths)
        self.pairs = self.a[a_links].astype(np.int64) << 32 | self.b[b_links]
        self.ends = np.searchsorted(a_links, self.a_ends)

    def distinct_pairs(self) -> list[np.ndarray]:
        """The pairs of each document."""
        return [np.unique(self.pairs[start:end]) for start, end in zip(self.ends, self.ends[1:])]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums over the links of each document."""
        return np.diff(np.r_[0, np.cumsum(values)][self.ends])

    def written_groups(self) -> tuple[np.ndarray, list[str]]:
        """Number of groups of each document, and the groups as text."""
        a_groups, b_groups = groups(*self.widths)
        a_last, b_last = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_last[a_groups.starts[1:] - 1] = 1
        b_last[b_groups.starts[1:] - 1] = 1
        signed = np.empty(len(self.a) + len(self.b), np.int64)
        signed[a_groups.columns + b_groups.starts[:-1][a_groups.rows()]] = self.a * 2 + a_last
        signed[b_groups.columns + a_groups.starts[1:][b_groups.rows()]] = (self.b + len(self.tokenizers.a_widths)) * 2 + b_last
        ends = self.a_ends + self.b_ends
        texts = ["".join(map(self.tokenizers.signed.__getitem__, signed[start:end].tolist()))[:-1] for start, end in zip(ends, ends[1:])]
        return np.diff(np.searchsorted(a_groups.starts, self.a_ends)), texts


def _parts(column: pa.StructArray, names: tuple[str, str]) -> Iterator[_Part]:
    for first in range(0, len(column), ROWS_AT_ONCE):
        a, b = column.slice(first, ROWS_AT_ONCE).flatten()
        yield _Part(a, b, _tokenizers(*names))


def _pair_counts(tokens: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Every linked pair of ids: the documents that have it, and whether no pair of its A id is in more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = [pairs_ for part in _parts(batch.column("tokens"), names) for pairs_ in part.distinct_pairs()]
            found, uses = np.unique(np.concatenate([pairs[:0], *new]), return_counts=True)
            both, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, uses]), len(both)).astype(np.int64)
            pairs = both
            if len(pairs) > COUNTED_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "documents"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "documents"])

    counts = stage_table(tokens.select("tokens").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents")),
                         "token-pairs").withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return stage_table(counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "token-pairs")


def link_tokens(documents: DataFrame, byte_file: str, piece_file: str, text: str = "text", columns: list[str] | None = None,
                known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Add ``links``, a struct, to ``columns`` (by default all) of every document.

    Tokenizer A reads ``byte_file`` (a byte-level vocabulary in JSON), B reads
    ``piece_file`` (a piece model that puts a space before the text); both are
    paths that the driver can read. Fields: ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups`` (as text: ``a1,a2|b1;a3|b2``), ``n_links`` (pairs
    of tokens that share bytes), ``count_sum`` (over the links, the number of
    documents that link the same ids) and ``n_best`` (links whose number is
    the greatest of their A id). Special tokens in texts are ordinary text.

    Null and empty texts, and texts that the tokens do not spell exactly, have
    no tokens. Repeated rows count as documents. A column ``links`` is replaced.
    """
    context = documents.sparkSession.sparkContext
    for path in (byte_file, piece_file):
        context.addFile(path)
    names = tuple(path.rstrip("/").rpartition("/")[2] for path in (byte_file, piece_file))

    def encode(texts: pa.Array) -> pa.Array:
        found = [_tokenizers(*names).encode(value) for value in texts.to_pylist()]
        return pa.StructArray.from_arrays([_lists([a for a, _ in found]), _lists([b for _, b in found])], names=["a", "b"])

    kept = documents.drop("links")
    tokens = stage_table(kept.select(F.struct(*(columns or kept.columns)).alias("document"), F.monotonically_increasing_id().alias("row"),
                                     F.arrow_udf(encode, "struct<a:array<int>,b:array<int>>")(F.col(text).cast("string")).alias("tokens")), "tokens")
    counts = _pair_counts(tokens, names)
    usual = counts.orderBy(F.desc("documents")).limit(known_pairs).toArrow().sort_by("pair")
    known, uses, best = (usual[name].to_numpy() for name in ("pair", "documents", "best"))
    # A last entry that no pair equals, so that every search ends inside.
    known, uses, best = np.r_[known, np.iinfo(np.int64).max], np.r_[uses, 0], np.r_[best, False]

    def link(column: pa.Array) -> pa.Array:
        found = []
        for part in _parts(column, names):
            place = np.searchsorted(known, part.pairs)
            place[known[place] != part.pairs] = len(known) - 1
            n_groups, written = part.written_groups()
            found.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(part.a_ends)), pa.array(np.diff(part.b_ends)), pa.array(n_groups), pa.array(written, pa.string()),
                 pa.array(np.diff(part.ends)), pa.array(part.sums(best[place])), pa.array(part.sums(uses[place]))],
                names=["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]))
        return pa.concat_arrays(found)

    links = F.arrow_udf(link, "struct<n_a:long,n_b:long,n_groups:long,groups:string,n_links:long,n_best:long,count_sum:long>")
    linked = tokens.select("document", "row", links("tokens").alias("links"))
    if len(known) <= known_pairs:
        return linked.select("document.*", "links")

    def unusual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for number, part in enumerate(_parts(batch.column("tokens"), names)):
                other = known[np.searchsorted(known, part.pairs)] != part.pairs
                owner = np.repeat(rows[number * ROWS_AT_ONCE:][:len(part.ends) - 1], np.diff(part.ends))
                yield pa.RecordBatch.from_arrays([pa.array(owner[other]), pa.array(part.pairs[other])], names=["row", "pair"])

    more = (tokens.select("row", "tokens").mapInArrow(unusual, "row long, pair long").join(counts, "pair")
            .groupBy("row").agg(F.sum("documents").alias("more_sum"), F.sum(F.col("best").cast("long")).alias("more_best")))
    return (linked.join(more, "row", "left")
            .withColumn("links", F.col("links").withField("n_best", F.col("links.n_best") + F.coalesce("more_best", F.lit(0)))
                        .withField("count_sum", F.col("links.count_sum") + F.coalesce("more_sum", F.lit(0))))
            .select("document.*", "links"))
