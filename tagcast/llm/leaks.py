"""Benchmark leaks: where documents repeat windows of words from benchmark items.

The words of all documents are stored once as a positional index, in blocks
that overlap by a window, so that no row is long. For every benchmark window,
the term that is rarest in the documents anchors the search: only places of
anchor terms are looked at, and the words around each are compared with the
item's. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.llm.joins import broadcast_if_small
from tagcast.session import stage_table

WINDOW_WORDS = 10
BLOCK_WORDS = 512

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _word_index(documents: DataFrame, text: str, columns: list[str], window: int) -> DataFrame:
    """Blocks of each document's words, with up to a window of context on both sides.

    ``offset`` is the place in the document of a block's first word and
    ``own`` the place in the block from which its own words begin. The first
    block of a document carries ``document`` and ``n_words``.
    """
    words = documents.select(F.struct(*columns).alias("document"), plain_words(F.col(text)).alias("words"),
                             F.monotonically_increasing_id().alias("row"))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS)))
    own = F.least("start", F.lit(window - 1))
    return (words.select("row", "document", "words", starts.alias("start"))
            .select("row", F.when(F.col("start") == 0, F.col("document")).alias("document"),
                    F.when(F.col("start") == 0, F.size("words").cast("long")).alias("n_words"),
                    (F.col("start") - own).alias("offset"), own.alias("own"),
                    F.slice("words", F.col("start") - own + 1, own + (BLOCK_WORDS + window - 1)).alias("words")))


def _places(index: DataFrame, *columns: str) -> DataFrame:
    """One row for each word of the documents: its ``term``, and its ``place`` in the block."""
    return (index.select("own", *columns, F.posexplode("words").alias("place", "term"))
            .where((F.col("place") >= F.col("own")) & (F.col("place") < F.col("own") + BLOCK_WORDS)))


def _anchors(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """One row per anchor: its term, item and place, and the item's words within a window of it."""
    places = items.select("item", "words", F.posexplode("words").alias("place", "term"))
    terms = stage_table(places.select("term").distinct(), "benchmark-terms")
    uses = (_places(index).select("term").join(broadcast_if_small(terms), "term")
            .groupBy("term").agg(F.count("*").alias("uses")))
    counted = (places.join(uses, "term", "left").groupBy("item")
               .agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("uses", F.lit(0)).alias("uses")))).alias("uses"),
                    F.first("words").alias("words")))
    length = F.least(F.lit(window), F.size("words"))
    rarest = (counted.select("item", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"),
                             "uses")
              .select("item", "words", "length", F.array_min(F.transform(F.slice("uses", F.col("start"), F.col("length")),
                                                                         lambda term: F.struct(term["uses"], term["place"]))).alias("rarest"))
              .where("rarest.uses > 0")
              .select("item", "words", "length", F.col("rarest.place").alias("anchor")).distinct())
    before = F.least("anchor", F.lit(window - 1))
    return stage_table(rarest.select(
        "item", "length", before.alias("before"), F.expr("words[anchor]").alias("term"),
        F.slice("words", F.col("anchor") - before + 1, before + window).alias("around")), "benchmark-anchors")


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
               columns: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` to ``columns`` (by default all) of every document.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one. ``n_hit`` counts the document's words that lie inside any
    occurrence of a window; ``items`` lists the items concerned, as sorted
    strings. Null and wordless texts have no words and no hits, null item ids
    take no part, and repeated rows are answered one by one. Columns of these
    names are replaced.
    """
    kept = documents.drop("n_words", "n_hit", "items")
    names = columns or kept.columns
    index = stage_table(_word_index(kept, text, names, window), "word-index")
    items = stage_table(benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"),
                                                                     plain_words(F.col("text")).alias("words"))
                        .where(F.size("words") > 0).distinct()
                        .select(F.struct("item_id", F.xxhash64("words").alias("text")).alias("item"), "words"), "benchmark-items")
    anchors = _anchors(items, index, window)
    # Where the item's words around the anchor would begin in the block, counted from 0; part may lie outside.
    first = F.col("place") - F.col("before")
    cut = F.greatest(F.lit(0), -first)
    # Most anchors stand among other words; a look at both neighbours leaves few places to compare.
    neighbour = [F.get("words", F.col("place") + step).eqNullSafe(F.get("around", F.col("before") + step)) for step in (-1, 1)]
    compared = (_places(index, "row", "offset", "words").join(broadcast_if_small(anchors), "term")
                .where((F.col("length") == 1) | neighbour[0] | neighbour[1])
                .select("row", "item", "length", (F.col("before") - cut).alias("before"), (F.col("offset") + first + cut).alias("first"),
                        F.slice("words", first + cut + 1, F.size("around") - cut).alias("there"),
                        F.slice("around", cut + 1, F.size("around")).alias("around")))
    same = F.array_join(F.zip_with("there", "around", lambda a, b: F.when(a.eqNullSafe(b), "1").otherwise("0")), "")
    # Places without a window become nulls, which the lists below leave out. A filter would be
    # moved into the join, where these expressions keep Spark from compiling the loop over words.
    occurs = F.col("left") + F.col("right") >= F.col("length")
    runs = (compared.withColumn("same", same)
            .withColumn("left", F.length(F.regexp_extract(F.expr("left(same, before)"), "1*$", 0)))
            .withColumn("right", F.length(F.regexp_extract(F.expr("substring(same, before + 1)"), "^1*", 0)))
            .select("row", F.when(occurs, F.col("item.item_id")).alias("item_id"),
                    F.when(occurs, F.struct((F.col("first") + F.col("before") - F.col("left")).alias("start"),
                                            (F.col("first") + F.col("before") + F.col("right")).alias("end"))).alias("run")))
    covered = F.aggregate(
        F.sort_array("runs"), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, run: F.struct((seen["words"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["start"], seen["end"]))).alias("words"),
                                   F.greatest(seen["end"], run["end"]).alias("end")))
    hits = (runs.groupBy("row").agg(F.collect_set("run").alias("runs"), F.sort_array(F.collect_set("item_id")).alias("items"))
            .select("row", covered["words"].cast("long").alias("n_hit"), "items"))
    return (index.where("document is not null").select("row", "document", "n_words").join(hits, "row", "left")
            .select("document.*", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
