"""Near copies: an exact join of documents whose sets of word shingles overlap.

Two documents link if the Jaccard similarity of their sets reaches a limit.

1. A document that has too many shingles of its own cannot link. Counting
   only shingles in the lower part of the hash range proves this for most.
2. The others are indexed by their rarest shingles. Sets that link share one
   of them, so an index list names all possible partners.
3. A shingle's position in a set, from rare to frequent, bounds what two sets
   can still share from there on. Pairs below the limit are skipped.
4. Similar sets have similar answers. Each set is compared with a pivot, the
   one among its likes whose shingles are used most; lists then name pivots
   instead of sets. The distances to the pivots tell which members could still
   link across two pivots, and only those are compared.

Every comparison counts the whole intersection, so no link is estimated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.llm.joins import broadcast_if_small, connected_components
from tagcast.session import stage_table

SHINGLE_WORDS = 5
PERCENT = 75
# Share of the hash range that is counted first: a little more than the share of a set that rules out a link.
FIRST_SHARE = 0.4

_SETS = "struct<key:long,n:int,shingles:array<long>>"
_SET_TYPE = pa.struct([("key", pa.int64()), ("n", pa.int32()), ("shingles", pa.list_(pa.int64()))])


def shingles(data: bytes) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words of a UTF-8 text; a shorter text is one run."""
    words = data.lower().split()
    if not words:
        return np.empty(0, np.int64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64).view(np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(count, np.uint64)
    for place in range(SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[place:place + count]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((mixed ^ (mixed >> np.uint64(27))).view(np.int64))


def shingle_set(text: Column, share: float = 1.0) -> Column:
    """A text's set as ``key`` (equal for equal sets), ``n`` (its size) and the shingles in the lower ``share`` of the hash range."""
    limit = -2 ** 63 + int(share * (2 ** 64 - 1))

    @F.arrow_udf(_SETS)
    def read(values: pa.Array) -> pa.Array:
        sets = [shingles(value or b"") for value in values.to_pylist()]
        keys = pa.array([xxhash.xxh3_64_intdigest(found.tobytes()) for found in sets], pa.uint64()).view(pa.int64())
        parts = [found[:np.searchsorted(found, limit, side="right")] for found in sets]
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), np.concatenate(parts)) if parts else []
        return pa.StructArray.from_arrays([keys, pa.array([len(found) for found in sets], pa.int32()), lists or pa.array([], pa.list_(pa.int64()))],
                                          fields=list(_SET_TYPE))

    return read(text.cast("binary"))


def _prefix(n: Column) -> Column:
    """Any so many shingles of a set include one of every partner's."""
    return n - F.ceil(n * PERCENT / 100) + 1


def _overlap(a: np.ndarray, b: np.ndarray) -> tuple[bool, float]:
    """Whether two sets link, and their Jaccard distance."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - common
    return 100 * common >= PERCENT * union, 1 - common / union


def _possible(documents: DataFrame, text: str, sizes: DataFrame, first: DataFrame) -> DataFrame:
    """The distinct sets that may have a partner, with all their shingles.

    ``sizes`` names a text of each set by its hash, ``first`` has the lower shingles of all.
    """
    # Dealt out before they are grouped: hardly any two rows of a task could be combined.
    own = (first.repartition("shingle").groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other"))
           .where("key = other").groupBy("key").agg(F.count("*").alias("own")))
    left = sizes.join(own, "key", "left").where((F.col("n") > 0) & (F.coalesce("own", F.lit(0)) < _prefix(F.col("n")))).select("print")
    left = broadcast_if_small(stage_table(left, "possible-partners"), 4_000_000)
    texts = documents.select(F.col(text).alias("text"), F.xxhash64(text).alias("print")).join(left, "print")
    return stage_table(texts.select(shingle_set(F.col("text")).alias("set")).select("set.*")
                       .groupBy("key").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles")), "shingle-sets")


def _index(sets: DataFrame) -> DataFrame:
    """Index lists over the rarest shingles of every set, without lists of one.

    Rows are (shingle, key, n, rest, weight): ``rest`` counts the set's shared
    shingles from this one on, ``weight`` tells how much its shingles are used.
    """
    places = sets.select("key", "n", F.explode("shingles").alias("shingle")).repartition("shingle")
    uses = places.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = (places.join(uses, "shingle").groupBy("key", "n")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared"), (F.sum(F.log2("uses")) / F.col("n")).alias("weight")))
    kept = _prefix(F.col("n")) - (F.col("n") - F.size("shared"))
    return stage_table(shared.where(kept > 0)
                       .select("key", "n", "weight", F.size("shared").alias("size"), F.posexplode(F.slice("shared", F.lit(1), kept.cast("int"))).alias("at", "place"))
                       .select("place.shingle", "key", "n", (F.col("size") - F.col("at")).alias("rest"), "weight"), "shingle-index")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``linked`` and ``distance`` to pairs of keys ``a``, ``b``."""
    @F.arrow_udf("struct<linked:boolean,distance:double>")
    def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [_overlap(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b)]
        return pa.array([{"linked": bool(linked), "distance": float(distance)} for linked, distance in found],
                        pa.struct([("linked", pa.bool_()), ("distance", pa.float64())]))

    left, right = (sets.select(F.col("key").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", overlap("a_set", "b_set").alias("found")).select("a", "b", "found.*")


def _can_link(a_least: str, a_most: str, b_least: str, b_most: str) -> Column:
    """Whether sets of these sizes can link if the first shingle they share is the one of this list."""
    possible = F.least("a_rest", "b_rest") * (100 + PERCENT) >= (F.col(a_least) + F.col(b_least)) * PERCENT
    return possible & (F.col(a_least) * PERCENT <= F.col(b_most) * 100) & (F.col(b_least) * PERCENT <= F.col(a_most) * 100)


def _pairs(lists: DataFrame) -> DataFrame:
    """Distinct pairs a < b of pivots in the same index list with members that could link."""
    left, right = (lists.select("shingle", F.col("pivot").alias(side), *(F.col(name).alias(f"{side}_{name}") for name in ("least", "most", "rest")))
                   for side in "ab")
    return (left.join(right, "shingle").where((F.col("a") < F.col("b")) & _can_link("a_least", "a_most", "b_least", "b_most"))
            .select("a", "b").distinct())


def _near_pivots(marks: DataFrame, near: str, sets: DataFrame) -> DataFrame:
    """(key, next, distance) for every set that links with the most used set of the same ``near``."""
    pivots = marks.groupBy(near).agg(F.max(F.struct("weight", "key"))["key"].alias("b"))
    pairs = marks.select(F.col("key").alias("a"), near).join(pivots, near).where("a <> b").select("a", "b")
    return stage_table(_compare(pairs, sets).where("linked").select(F.col("a").alias("key"), F.col("b").alias("next"), "distance"), "pivots")


def _links(sets: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets that links connect."""
    index = _index(sets)
    lengths = index.join(index.groupBy("shingle").agg(F.count("*").alias("length")), "shingle")
    longest = lengths.groupBy("key").agg(F.max(F.struct("length", "shingle"))["shingle"].alias("longest"), F.first("weight").alias("weight"))
    # Similar sets mostly share their least shingle, or their greatest, or their longest index list.
    marks = stage_table(sets.select("key", F.element_at("shingles", 1).alias("least"), F.element_at("shingles", -1).alias("greatest"))
                        .join(longest, "key"), "set-marks")
    near, stars, left = marks.select("key", F.col("key").alias("pivot"), F.lit(0.0).alias("reach")), [], marks
    for name in ("least", "greatest", "longest"):
        step = _near_pivots(left, name, sets)
        stars.append(step.select(F.col("key").alias("a"), F.col("next").alias("b")))
        near = stage_table(near.join(step.withColumnRenamed("key", "pivot"), "pivot", "left").select(
            "key", F.coalesce("next", "pivot").alias("pivot"), (F.col("reach") + F.coalesce("distance", F.lit(0.0))).alias("reach")), "pivots")
        left = marks.join(near.where("key = pivot").select("key"), "key")
    stars = stars[0].unionByName(stars[1]).unionByName(stars[2])

    places = index.join(near, "key")
    lists = places.groupBy("shingle", "pivot").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("rest"))
    compared = stage_table(_compare(_pairs(lists), sets), "pivot-pairs")
    edges = stage_table(stars.unionByName(compared.where("linked").select("a", "b")), "links")

    # Members of two pivots can link only if the pivots are near enough; connected ones need no more links.
    groups = connected_components(edges)
    group = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    reach = near.groupBy("pivot").agg(F.max("reach").alias("reach"), F.count("*").alias("members"))
    far = lambda side: reach.select(F.col("pivot").alias(side), F.struct("members", F.col("pivot"), "reach").alias(f"{side}_side"))
    limit = 1 - PERCENT / 100 + 1e-9
    open_ = (compared.where("not linked").join(group("a"), "a", "left").join(group("b"), "b", "left")
             .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).join(far("a"), "a").join(far("b"), "b")
             .where((F.col("a_side.reach") + F.col("b_side.reach") > 0) & (F.col("distance") - F.col("a_side.reach") - F.col("b_side.reach") <= limit))
             # The pivot with fewer members goes first, so that the others are only looked up.
             .select(F.least("a_side", "b_side")["pivot"].alias("a_pivot"), F.greatest("a_side", "b_side")["pivot"].alias("b_pivot"), "distance"))
    member = lambda side: places.select("shingle", F.col("pivot").alias(f"{side}_pivot"), F.col("key").alias(side),
                                        *(F.col(name).alias(f"{side}_{name}") for name in ("reach", "n", "rest")))
    crossing = (stage_table(open_, "open-pivots").join(member("a"), "a_pivot").join(member("b"), ["b_pivot", "shingle"])
                .where((F.col("distance") - F.col("a_reach") - F.col("b_reach") <= limit) & _can_link("a_n", "a_n", "b_n", "b_n"))
                .select("a", "b").distinct())
    return edges.unionByName(_compare(crossing, sets).where("linked").select("a", "b"))


def near_copies(documents: DataFrame, text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to ``columns`` (by default all) of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included. Equal sets link. Documents without words have
    no shingles and link with nothing; repeated rows count as documents.
    Null ids are never smallest. Sets are told apart by 64-bit hashes.
    Columns of these names are replaced.
    """
    kept = documents.drop("n_shingles", "component_id")
    names = columns or kept.columns
    rows = stage_table(kept.select(F.struct(*names).alias("document"), F.col("doc_id").alias("id"), F.xxhash64(text).alias("print"),
                                   shingle_set(F.col(text), FIRST_SHARE).alias("set")).select("document", "id", "print", "set.*"), "document-sets")
    smallest = rows.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.min("print").alias("print"))
    groups = connected_components(_links(_possible(kept, text, smallest.select("key", "n", "print"), rows.select("key", F.explode("shingles").alias("shingle")))))
    reached = (smallest.join(groups.withColumnRenamed("node", "key"), "key", "left")
               .select("key", F.coalesce("component", "key").alias("component"), "id"))
    least = reached.groupBy("component").agg(F.min("id").alias("component_id"))
    answers = reached.join(least, "component").select("key", "component_id")
    return (rows.join(answers, "key", "left")
            .select("document.*", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
