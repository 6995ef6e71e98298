"""Scalable per-series scans: row positions, nearest values, look-back blocks.

A window partitioned only by ``instance_id`` puts a plant's whole series in
one task; one plant may hold a large share of all rows. These helpers split
each series into time chunks (``(instance_id, chunk)`` partitions) and
stitch the chunks together with a small per-chunk summary table:

* ``with_positions`` gives every row its 0-based position in its series from
  chunk row counts and their prefix sums.
* ``carry_neighbours`` gives every row, per column, the nearest non-null value
  at or before it and at or after it, with their positions, crossing chunk
  edges through the summary table.
* ``blocked`` lays a series out in blocks of a fixed number of rows, with
  copies of the neighbouring rows a look-back or look-ahead frame needs, so
  row-framed windows run per block.

The summary table has one row per series and chunk, so its size grows with
the time span, not with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagcast.functions.sql import q

POS = "_pos"
COUNT = "_n"
CHUNK = "_chunk"
BLOCK = "_block"
OWNER = "_owner"

# Width of a time chunk. An hour of one plant's rows fits a task even at
# sub-second sampling; the summary table holds one row per plant-hour.
DEFAULT_CHUNK_SECONDS = 3600
# Rows per block for row-framed windows.
DEFAULT_BLOCK_ROWS = 50_000


def _chunk_expr(time_col: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def _local(df: DataFrame, keys: Sequence[str], time_col: str, chunk_seconds: int) -> tuple[DataFrame, Window]:
    chunked = df.withColumn(CHUNK, _chunk_expr(time_col, chunk_seconds))
    w = Window.partitionBy(*keys, CHUNK).orderBy(F.col(time_col).asc())
    return chunked.withColumn("_lrn", F.row_number().over(w)), w


def _offsets(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix sums of chunk row counts: the position of each chunk's first row."""
    w = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return (summary.withColumn("_offset", F.coalesce(F.sum("_cn").over(w), F.lit(0)).cast("long"))
            .withColumn(COUNT, F.sum("_cn").over(Window.partitionBy(*keys)).cast("long")))


def with_positions(df: DataFrame, keys: Sequence[str] = ("instance_id",), time_col: str = "timestamp",
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``_pos`` (0-based position by time) and ``_n`` (rows in the series).

    Times must be distinct within a series.
    """
    local, _ = _local(df, keys, time_col, chunk_seconds)
    summary = local.groupBy(*keys, CHUNK).agg(F.max("_lrn").alias("_cn"))
    summary = _offsets(summary, keys).select(*keys, CHUNK, "_offset", COUNT)
    return (local.join(summary, [*keys, CHUNK], "inner")
            .withColumn(POS, F.col("_offset") + F.col("_lrn") - 1)
            .drop("_offset", "_lrn", CHUNK))


def carry_neighbours(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",),
                     time_col: str = "timestamp",
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``_pos`` and, per column c, the nearest non-null values around each row.

    ``_prev_v__c`` / ``_prev_p__c`` are the value and position of the last
    non-null value at or before the row; ``_next_v__c`` / ``_next_p__c`` the
    first at or after it. Null when there is none.
    """
    base, _ = _local(df, keys, time_col, chunk_seconds)
    part = ", ".join([q(k) for k in keys] + [CHUNK])
    asc = (f"OVER (PARTITION BY {part} ORDER BY {q(time_col)} ASC "
           f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    desc = (f"OVER (PARTITION BY {part} ORDER BY {q(time_col)} DESC "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    # Positions and values apart, as Spark handles numbers much faster than structs.
    marks = {c: f"CASE WHEN {q(c)} IS NOT NULL THEN _lrn END" for c in columns}
    local_exprs = ["*"]
    for c in columns:
        local_exprs += [f"last({marks[c]}, true) {asc} AS {q('_lp__' + c)}", f"last({q(c)}, true) {asc} AS {q('_lpv__' + c)}",
                        f"last({marks[c]}, true) {desc} AS {q('_ln__' + c)}", f"last({q(c)}, true) {desc} AS {q('_lnv__' + c)}"]
    local = base.selectExpr(*local_exprs)

    # The chunk summary reads the row-numbered rows, not the windowed ones.
    aggs = [F.expr("count(1) AS _cn")]
    for c in columns:
        aggs += [F.expr(f"max({marks[c]}) AS {q('_cl__' + c)}"), F.expr(f"max_by({q(c)}, {marks[c]}) AS {q('_clv__' + c)}"),
                 F.expr(f"min({marks[c]}) AS {q('_cf__' + c)}"), F.expr(f"min_by({q(c)}, {marks[c]}) AS {q('_cfv__' + c)}")]
    summary = _offsets(base.groupBy(*keys, CHUNK).agg(*aggs), keys)
    kpart = ", ".join(q(k) for k in keys)
    before = f"OVER (PARTITION BY {kpart} ORDER BY {CHUNK} ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    after = f"OVER (PARTITION BY {kpart} ORDER BY {CHUNK} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carried = [q(k) for k in keys] + [CHUNK, "_offset", COUNT]
    for c in columns:
        carried += [f"last(_offset + {q('_cl__' + c)} - 1, true) {before} AS {q('_in_prev__' + c)}",
                    f"last({q('_clv__' + c)}, true) {before} AS {q('_in_prev_v__' + c)}",
                    f"last(_offset + {q('_cf__' + c)} - 1, true) {after} AS {q('_in_next__' + c)}",
                    f"last({q('_cfv__' + c)}, true) {after} AS {q('_in_next_v__' + c)}"]
    summary = summary.selectExpr(*carried)

    joined = local.join(summary, [*keys, CHUNK], "inner")
    out = [q(c) for c in df.columns] + [f"_offset + _lrn - 1 AS {POS}", COUNT]
    for c in columns:
        out += [
            f"coalesce({q('_lpv__' + c)}, {q('_in_prev_v__' + c)}) AS {q('_prev_v__' + c)}",
            f"coalesce(_offset + {q('_lp__' + c)} - 1, {q('_in_prev__' + c)}) AS {q('_prev_p__' + c)}",
            f"coalesce({q('_lnv__' + c)}, {q('_in_next_v__' + c)}) AS {q('_next_v__' + c)}",
            f"coalesce(_offset + {q('_ln__' + c)} - 1, {q('_in_next__' + c)}) AS {q('_next_p__' + c)}",
        ]
    return joined.selectExpr(*out)


def blocked(positioned: DataFrame, keys: Sequence[str] = ("instance_id",), lookback: int | Column = 0,
            lookahead: int = 0, block_rows: int | Column = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Lay a positioned series out in blocks of ``block_rows`` rows.

    Each row is owned by block ``_pos div block_rows`` and is also copied into
    the next block when it lies in the last ``lookback`` rows of its block,
    and into the previous block when it lies in the first ``lookahead`` rows.
    A window ``partitionBy(*keys, _block).orderBy(_pos)`` then sees every row
    a frame of that reach needs; keep only ``_owner`` rows afterwards. Columns
    give each series its own look-back and block size, at least as large.
    """
    each = isinstance(lookback, Column)
    if not each and (lookback > block_rows or lookahead > block_rows):
        block_rows = max(lookback, lookahead)
    own = F.floor(F.col(POS) / F.lit(block_rows)).cast("long")
    offset = F.col(POS) - own * F.lit(block_rows)
    targets = F.array(F.struct(own.alias("b"), F.lit(True).alias("o")))
    if each or lookback > 0:
        targets = F.when(offset >= F.lit(block_rows - lookback),
                         F.array_append(targets, F.struct((own + 1).alias("b"), F.lit(False).alias("o")))
                         ).otherwise(targets)
    if lookahead > 0:
        targets = F.when(offset < F.lit(lookahead),
                         F.array_append(targets, F.struct((own - 1).alias("b"), F.lit(False).alias("o")))
                         ).otherwise(targets)
    exploded = positioned.withColumn("_t", F.explode(targets))
    return (exploded.withColumn(BLOCK, F.col("_t.b")).withColumn(OWNER, F.col("_t.o"))
            .drop("_t").where(F.col(BLOCK) >= 0))


def block_window(keys: Sequence[str] = ("instance_id",)) -> Window:
    """The window over a blocked layout; add ``rowsBetween`` for frames."""
    return Window.partitionBy(*keys, BLOCK).orderBy(POS)


def previous_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("instance_id",),
                    time_col: str = "timestamp",
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``_lag1_<c>``: the value of each column on the previous row of the series.

    Inside a chunk this is ``lag``; a chunk's first row reads the last row of
    the preceding non-empty chunk from the summary table.
    """
    local, w = _local(df, keys, time_col, chunk_seconds)
    for c in columns:
        local = local.withColumn(f"_ll_{c}", F.lag(c).over(w))
    aggs = [F.max(F.struct(F.col("_lrn").alias("p"), *[F.col(c).alias(c) for c in columns])).alias("_last")]
    summary = local.groupBy(*keys, CHUNK).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(CHUNK)
    summary = summary.select(*keys, CHUNK, F.lag("_last").over(before).alias("_prev_last"))
    joined = local.join(summary, [*keys, CHUNK], "inner")
    out = [F.col(c) for c in df.columns]
    for c in columns:
        out.append(F.when(F.col("_lrn") == 1, F.col(f"_prev_last.{c}"))
                   .otherwise(F.col(f"_ll_{c}")).alias(f"_lag1_{c}"))
    return joined.select(*out)


def running_counts(df: DataFrame, flags: Sequence[str], keys: Sequence[str] = ("instance_id",),
                   time_col: str = "timestamp", order: Sequence[str] = (),
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``_pos`` and, per boolean column f, ``_cum_<f>``: rows up to and including this one
    (in ``time_col`` then ``order``) where f is true.

    Times need not be distinct; ``order`` breaks ties (rows equal in every
    ordering column are interchangeable). Computed per chunk and stitched by
    prefix sums over the chunk table, like the positions.
    """
    chunked = df.withColumn(CHUNK, _chunk_expr(time_col, chunk_seconds))
    part = [*keys, CHUNK]
    sort = [F.col(time_col).asc(), *[F.col(c).asc() for c in order]]
    w = Window.partitionBy(*part).orderBy(*sort)
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("_lrn", F.row_number().over(w))
    for f in flags:
        local = local.withColumn(f"_lc_{f}", F.sum(F.col(f).cast("long")).over(frame))
    summary = local.groupBy(*part).agg(F.max("_lrn").alias("_cn"),
                                       *[F.sum(F.col(f).cast("long")).alias(f"_tc_{f}") for f in flags])
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part, F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_offset"),
                             *[F.coalesce(F.sum(f"_tc_{f}").over(before), F.lit(0)).alias(f"_to_{f}")
                               for f in flags])
    joined = local.join(summary, part, "inner")
    out = [F.col(c) for c in df.columns] + [(F.col("_offset") + F.col("_lrn") - 1).alias(POS)]
    out += [(F.col(f"_to_{f}") + F.col(f"_lc_{f}")).alias(f"_cum_{f}") for f in flags]
    return joined.select(*out)
