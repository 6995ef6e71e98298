"""Exact removal of repeated byte strings: what stood earlier in the corpus goes, its first use stays.

A suffix array of the corpus would name and sort every byte. Here only a sample
of places is named and sorted, like with a difference cover, but a place is
chosen by what the text says there: of every run of bytes as long as a match,
the place with the least hash. So equal runs have their place at the same
distance from the start, wherever they stand.

1. Starts that chose the same place form a stretch. Stretches are named by
   hashes and sorted by place, name and document. One that equals the stretch
   before it repeats as a whole.
2. Different stretches around equal places may still share some runs. Only
   there is every run named, sorted and compared with the one before it.
3. Runs that repeat within one document are found where it is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.session import stage_table

MATCH_BYTES = 100
# Bytes after a place that decide whether it is chosen.
PLACE_BYTES = 48
# Texts are read in parts of about so many bytes. A longer text is a part of its own and takes some 60 times its size.
PART_BYTES = 1 << 21
ROWS_IN_TASK = 1_000_000

# Documents without an id get one from here on.
_NO_ID = 2 ** 62
# Names of places have 48 bits, so that they pack well: places of one name by chance only cost a comparison.
_PLACE_SHIFT = np.uint64(16)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_NAMES = np.random.default_rng(1).integers(0, 2 ** 63, 256, dtype=np.uint64)


def _chained(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ^ (a >> np.uint64(29))) * _FACTOR + b


def _over_runs(values: np.ndarray, length: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over the ``length`` values from each place on, by doubling. Meaningless where fewer are left."""
    whole, done, span = None, 0, 1
    while True:
        if length & span:
            part = np.roll(values, -done)
            whole = part if whole is None else join(whole, part)
            done += span
        if done == length:
            return whole
        values = join(values, np.roll(values, -span))
        span *= 2


def _run_names(data: np.ndarray, length: int) -> np.ndarray:
    return _over_runs(_BYTE_NAMES[data], length, _chained)


def _numbers(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def _repeated_starts(runs: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks every start whose run also starts earlier in the same text; only texts that repeat a place can have one."""
    texts = text.astype(np.uint64) * _FACTOR
    _, group, uses = np.unique(places ^ texts[first], return_inverse=True, return_counts=True)
    again = uses[group] > 1
    starts = _numbers(first[again], (last - first + 1)[again])
    _, earliest = np.unique(runs[starts] ^ texts[starts], return_index=True)
    repeated = np.zeros(len(text), bool)
    repeated[starts] = True
    repeated[starts[earliest]] = False
    return repeated


def _stretches(data: np.ndarray, lengths: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """The stretches of texts that stand one after the other in ``data``, and the starts that repeat within a text.

    Both as (text, first start, further starts); stretches also have the names
    of their place and of all their bytes. Stretches that repeat within their
    text are left out.
    """
    begins = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    places_in_text = np.arange(len(data)) - begins[text]
    starts = np.flatnonzero(places_in_text + MATCH_BYTES <= lengths[text])
    if not len(starts):
        return (starts,) * 5, (starts,) * 3
    runs, places = _run_names(data, MATCH_BYTES), _run_names(data, PLACE_BYTES)
    ordered = (places >> np.uint64(32) << np.uint64(32)) | np.arange(len(data), dtype=np.uint64)
    chosen = (_over_runs(ordered, MATCH_BYTES - PLACE_BYTES + 1, np.minimum)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, (np.diff(chosen) != 0) | (np.diff(starts) != 1)])
    first, last, chosen = starts[cuts], starts[np.r_[cuts[1:], len(starts)] - 1], chosen[cuts]

    repeated = _repeated_starts(runs, text, first, last, places[chosen])
    own_first, own_end = np.flatnonzero(np.diff(np.r_[False, repeated, False])).reshape(-1, 2).T
    known = np.r_[0, np.cumsum(repeated)]
    new = known[last + 1] - known[first] <= last - first
    first, last, chosen = first[new], last[new], chosen[new]
    shape = ((chosen - first) * MATCH_BYTES + last - first).astype(np.uint64)
    names = _chained(_chained(runs[first], runs[last]), shape)
    return ((text[first], places_in_text[first], last - first, (places[chosen] >> _PLACE_SHIFT).view(np.int64), names.view(np.int64)),
            (text[own_first], places_in_text[own_first], own_end - own_first - 1))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows part by part, with the bytes of their ``data`` and its lengths."""
    for batch in batches:
        column = batch.column("data").cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        cuts = np.flatnonzero(np.diff((ends[:-1] - ends[0]) // PART_BYTES)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(column)]):
            if end > start:
                yield batch.slice(start, end - start), data[ends[start]:ends[end]], np.diff(ends[start:end + 1])


def _read_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, lengths in _parts(batches):
        (text, at, more, place, name), (own_text, own_at, own_more) = _stretches(data, lengths)
        nothing = pa.nulls(len(own_text), pa.int64())
        text = np.r_[text, own_text]
        yield pa.RecordBatch.from_arrays(
            [rows.column("id").take(text), rows.column("print").take(text), pa.array(np.r_[at, own_at], pa.int32()), pa.array(np.r_[more, own_more], pa.int32()),
             pa.concat_arrays([pa.array(place, pa.int64()), nothing]), pa.concat_arrays([pa.array(name, pa.int64()), nothing])],
            names=["id", "print", "at", "more", "place", "name"])


def _sorted_range(batches: Iterator[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, list[np.ndarray]] | None:
    """The rows of a task sorted by ``keys``, and these columns; nothing if there are none."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return None
    table = pa.Table.from_batches(parts)
    columns = [table[key].to_numpy() for key in keys]
    order = np.lexsort(columns[::-1])
    return table.take(order), [column[order] for column in columns]


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one range of the sorted stretches: those that repeat, and those that may share runs with others.

    Stretches of the first and last place may go on in the neighbouring
    ranges, so they are always left to the comparison by runs.
    """
    found = _sorted_range(batches, ["place", "name", "id"])
    if not found:
        return
    table, (place, name, ids) = found
    new_place = np.r_[True, place[1:] != place[:-1]]
    new_name = new_place | np.r_[True, name[1:] != name[:-1]]
    repeated = ids > ids[np.flatnonzero(new_name)][np.cumsum(new_name) - 1]
    shared = np.add.reduceat(new_name, np.flatnonzero(new_place), dtype=np.int64) > 1
    shared[[0, -1]] = True
    kept = repeated | shared[np.cumsum(new_place) - 1]
    yield from table.select(["id", "print", "at", "more"]).append_column("repeated", pa.array(repeated)).filter(pa.array(kept)).to_batches()


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one range of the sorted runs: those with an equal one before them, without ``run``.

    The earliest of the first and the last name keep their ``run``, as equal
    ones may stand in the neighbouring ranges.
    """
    found = _sorted_range(batches, ["run", "id"])
    if not found:
        return
    table, (run, ids) = found
    new = np.r_[True, run[1:] != run[:-1]]
    repeated = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    open_ = ~repeated & ((run == run[0]) | (run == run[-1]))
    names = pa.array(run, mask=repeated)
    yield from table.select(["id", "print", "at"]).append_column("run", names).filter(pa.array(repeated | open_)).to_batches()


def _in_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal stored rows out by ranges of the keys that one task can hold each."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(max(least, rows.count() // ROWS_IN_TASK), *keys)


def _name_open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, lengths in _parts(batches):
        names, begins = _run_names(data, MATCH_BYTES), np.cumsum(lengths) - lengths
        stretches = rows.column("stretches")
        text = np.repeat(np.arange(len(lengths)), stretches.value_lengths().to_numpy())
        at, more = (stretches.flatten().field(number).to_numpy() for number in (0, 1))
        starts, text = _numbers(at, more + 1), np.repeat(text, more + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[begins[text] + starts].view(np.int64)), rows.column("id").take(text), rows.column("print").take(text), pa.array(starts, pa.int32())],
            names=["run", "id", "print", "at"])


def _without(data: pa.Array, starts: pa.Array) -> pa.Array:
    """The bytes that no repeated run covers, and the spans of the others."""
    result = []
    for value, found in zip(data, starts):
        value = value.as_py() or b""
        edges = np.zeros(len(value) + 1, np.int64)
        if found.is_valid:
            at, more = (found.values.field(number).to_numpy() for number in (0, 1))
            np.add.at(edges, at, 1)
            np.add.at(edges, at + more + MATCH_BYTES, -1)
        covered = np.cumsum(edges[:-1]) > 0
        spans = np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)
        kept = np.frombuffer(value, np.uint8)[~covered].tobytes() if len(spans) else value
        result.append({"kept": kept, "removed": [{"start": start, "end": end} for start, end in spans.tolist()]})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(result, pa.struct([("kept", pa.binary()), ("removed", pa.list_(span))]))


def _by_document(starts: DataFrame, name: str) -> DataFrame:
    return starts.groupBy("id", "print").agg(F.collect_list(F.struct("at", "more")).alias(name))


def remove_repeats(documents: DataFrame, text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Add ``kept`` and ``removed`` to ``columns`` (by default all) of every document.

    A byte goes if a run of ``MATCH_BYTES`` bytes covers it that also starts
    earlier: in a document with a smaller ``doc_id``, or before in the same
    one. ``kept`` has the other bytes, ``removed`` the spans of those that
    went. Runs are judged on the texts as given. Null texts count as empty.
    Of documents with the same id, none is earlier than another. Those without
    one come last, in an order of their own; equal ones of them stay. Runs are
    told apart by 64-bit hashes. Columns of the two names are replaced.
    """
    # A document is known by its id and, as ids may repeat, a short hash of its text.
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID) + F.shiftrightunsigned(F.xxhash64(text), 2)).alias("id")
    print_ = F.hash(text).alias("print")
    texts = documents.select(own_id, print_, F.col(text).cast("binary").alias("data"))
    found = stage_table(texts.mapInArrow(_read_stretches, "id long, print int, at int, more int, place long, name long"), "stretches")
    stretches = found.where("place IS NOT NULL")
    compared = stage_table(_in_ranges(stretches, "place", "name", "id").mapInArrow(_compare_stretches, "id long, print int, at int, more int, repeated boolean"),
                           "compared-stretches")

    runs = stage_table(texts.join(_by_document(compared.where(~F.col("repeated")), "stretches"), ["id", "print"])
                       .mapInArrow(_name_open_runs, "run long, id long, print int, at int"), "runs")
    compared_runs = stage_table(_in_ranges(runs, "run", "id").mapInArrow(_compare_runs, "id long, print int, at int, run long"), "compared-runs")
    # Two names for each range at most.
    open_ = compared_runs.where("run IS NOT NULL")
    late = compared_runs.where("run IS NULL").drop("run").unionByName(
        open_.join(open_.groupBy("run").agg(F.min("id").alias("earliest")), "run").where("id > earliest").select("id", "print", "at")).withColumn("more", F.lit(0))

    repeated = found.where("place IS NULL").select("id", "print", "at", "more").unionByName(
        compared.where("repeated").select("id", "print", "at", "more")).unionByName(late)
    without = F.arrow_udf(_without, "struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    kept = documents.drop("kept", "removed")
    names = columns or kept.columns
    return (kept.select(F.struct(*names).alias("document"), F.col(text).cast("binary").alias("data"), own_id, print_)
            .join(_by_document(repeated, "starts"), ["id", "print"], "left")
            .select("document", without("data", "starts").alias("found")).select("document.*", "found.*"))
