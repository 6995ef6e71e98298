"""Log-bilinear language model whose vocabulary grows with the training texts.

The model predicts each word from the mean vector of the words before, as a
walk down a binary tree: at every fork the context decides between the sides, so
that the chances of all outputs add up to one and a word costs only as many
steps as its path is long. Frequent words are outputs of their own. Rarer
ones lie below a fork for their ending, and there share outputs by a hash of
the whole word; there are as many of these as of frequent words. Words of one
shared output go by their counts, one unseen word included.

Word counts cover every training text and are joined to the texts by word;
only frequent words are known to every task.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.session import stage_table

# Words have outputs of their own if used at least once per so many times the root of all tokens: their number grows
# with the texts, but more slowly, as every task holds their vectors.
OWN_SHARE = 0.01
CLASSES = 128
KNOWN_WORDS = 50_000
WIDTH = 16
WINDOW = 8
BATCH_TOKENS = 2048
END = ""  # closes every text; no word is empty

_SCORED = "struct<n_tokens:long,n_known:long,counted:double,model:double,words:array<string>,uses:array<int>>"
_SCORED_TYPE = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counted", pa.float64()), ("model", pa.float64()),
                          ("words", pa.list_(pa.string())), ("uses", pa.list_(pa.int32()))])


def tokens(data: bytes | None) -> list[bytes]:
    return [*(data or b"").lower().split(), END.encode()]


class Outputs(dict):
    """The output number of a word: its own, or one that it shares with words of the same ending."""

    def __init__(self, own: tuple[bytes, ...], shares: int):
        super().__init__((word, number) for number, word in enumerate(own))
        self.own, self.shares = len(own), shares

    def __missing__(self, word: bytes) -> int:
        number = self.own + zlib.crc32(word[-3:]) % CLASSES * self.shares + zlib.crc32(word) % self.shares
        if len(self) < self.own + 500_000:
            self[word] = number
        return number


@dataclass(frozen=True)
class Tree:
    """For every output the forks from it up to the root and the side, 1 or -1, that it is on; all in one row."""

    first: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    odds: np.ndarray

    @staticmethod
    def grow(uses: np.ndarray, own: int) -> Tree:
        """Join the least used first: the outputs of each ending, then those with the frequent words. ``odds`` follow the uses."""
        count = len(uses)
        parent, side, odds = np.full(2 * count - 1, -1), np.zeros(2 * count - 1, np.int8), np.zeros(max(1, count - 1))
        made = count

        def join(nodes: list[tuple[float, int]]) -> tuple[float, int]:
            nonlocal made
            heapq.heapify(nodes)
            while len(nodes) > 1:
                (less, left), (more, right) = heapq.heappop(nodes), heapq.heappop(nodes)
                parent[[left, right]], side[left], side[right], odds[made - count] = made, -1, 1, math.log(more / less)
                heapq.heappush(nodes, (less + more, made))
                made += 1
            return nodes[0]

        leaves = [(float(weight), number) for number, weight in enumerate(uses)]
        shares = max(1, (count - own) // CLASSES)
        join(leaves[:own] + [join(leaves[start:start + shares]) for start in range(own, count, shares)])
        output, node, steps = np.arange(count), np.arange(count), []
        while len(output := output[(inner := parent[node] >= 0)]):
            node = node[inner]
            steps.append((output, parent[node] - count, side[node]))
            node = parent[node]
        outputs, forks, sides = (np.concatenate(part) for part in zip(*steps))
        order = np.argsort(outputs, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(outputs, minlength=count))])
        return Tree(first, forks[order].astype(np.int32), sides[order], odds)

    def paths(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``outputs``, fork, side) for every step of every path."""
        sizes = self.first[outputs + 1] - self.first[outputs]
        places = np.repeat(np.arange(len(outputs)), sizes)
        steps = np.arange(len(places)) + np.repeat(self.first[outputs] - np.cumsum(sizes) + sizes, sizes)
        return places, self.forks[steps], self.sides[steps]


def _sums(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(groups, column, count) for column in values.T], axis=1)


def _step(vectors: np.ndarray, squares: np.ndarray, rows: np.ndarray, pull: np.ndarray, rate: float) -> None:
    """One adaptive gradient step on those ``rows`` of the vectors that occur."""
    seen, number = np.zeros(len(vectors), bool), np.empty(len(vectors), np.int32)
    seen[rows] = True
    touched = np.flatnonzero(seen)
    number[touched] = np.arange(len(touched))
    gradient = _sums(number[rows], pull, len(touched))
    squares[touched] += gradient ** 2
    vectors[touched] += rate * gradient / np.sqrt(squares[touched])


@dataclass(frozen=True)
class Model:
    """``before`` holds a vector per output, ``after`` one per fork; the last column of ``after`` is its bias."""

    own: tuple[bytes, ...]
    before: np.ndarray
    after: np.ndarray
    given: Tree | None = None

    @cached_property
    def tree(self) -> Tree:
        return self.given or Tree.grow(np.ones(len(self.before)), len(self.own))

    @cached_property
    def outputs(self) -> Outputs:
        return Outputs(self.own, (len(self.before) - len(self.own)) // CLASSES)

    def batches(self, texts: list[list[bytes]]):
        """(first token, outputs, window starts, context vectors) for the tokens of all texts, batch after batch."""
        outputs = self.outputs
        ids = np.fromiter((outputs[word] for text in texts for word in text), np.int32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        for first in range(0, len(ids), BATCH_TOKENS):
            place = np.arange(first, min(first + BATCH_TOKENS, len(ids)))
            low = max(0, first - WINDOW)
            sums = np.zeros((place[-1] - low + 2, WIDTH), np.float32)
            np.cumsum(self.before[ids[low:place[-1] + 1]], axis=0, out=sums[1:])
            start = np.maximum(place - WINDOW, starts[place])
            size = np.maximum(1, place - start).astype(np.float32)[:, None]
            context = np.ones((len(place), WIDTH + 1), np.float32)
            context[:, :-1] = (sums[place - low] - sums[start - low]) / size
            yield first, ids[place], start, size, ids, context

    def log_chances(self, texts: list[list[bytes]]) -> np.ndarray:
        """Natural log chance of the output of every token."""
        found = [np.empty(0)]
        for _, target, _, _, _, context in self.batches(texts):
            places, forks, sides = self.tree.paths(target)
            scores = np.einsum("ij,ij->i", context[places], self.after[forks]) * sides
            found.append(-np.bincount(places, np.log1p(np.exp(-np.maximum(scores, -80))), len(target)))
        return np.concatenate(found)

    def train(self, texts: list[list[bytes]], gathered: list[np.ndarray], rate: float) -> int:
        """One pass of adaptive gradient steps over the texts; changes the vectors in place."""
        count = 0
        for first, target, start, size, ids, context in self.batches(texts):
            places, forks, sides = self.tree.paths(target)
            around, after = context[places], self.after[forks]
            pull = (sides / (1 + np.exp(np.minimum(np.einsum("ij,ij->i", around, after) * sides, 80))))[:, None]
            wanted = _sums(places, pull * after[:, :-1], len(target)) / size
            # Each word before receives the sum over the places whose window it is in.
            low = max(0, first - WINDOW)
            change = np.zeros((len(target) + first - low + 1, WIDTH))
            for column in range(WIDTH):
                change[:, column] = (np.bincount(start - low, wanted[:, column], len(change))
                                     - np.bincount(np.arange(len(target)) + first - low, wanted[:, column], len(change)))
            change = np.cumsum(change, axis=0)[:-1]
            seen = ids[low:first + len(target)]
            _step(self.after, gathered[0], forks, pull * around, rate)
            _step(self.before, gathered[1], seen, change, rate)
            count += len(target)
        return count


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``uses`` over all texts, the end of each text included."""
    def count(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                found = Counter()
                for value in batch.column(0).slice(first, 2000).to_pylist():
                    found.update(tokens(value))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "uses"])

    partial = texts.select(F.col(text).cast("binary")).mapInArrow(count, "word string, uses long")
    return stage_table(partial.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts")


def _fit(texts: DataFrame, text: str, own: tuple[bytes, ...], uses: np.ndarray, rounds: int, rate: float) -> Model:
    """Every task trains on its texts; the vectors that tasks changed are averaged by tokens after each round."""
    draw, tree = np.random.default_rng(17), Tree.grow(uses, len(own))
    after = np.column_stack([np.zeros((len(tree.odds), WIDTH)), tree.odds]).astype(np.float32)
    model = Model(own, draw.normal(0, 0.1, (len(uses), WIDTH)).astype(np.float32), after, tree)
    names = [f"v{column}" for column in range(WIDTH + 1)]

    for _ in range(rounds):
        def train(batches, model=model):
            mine = Model(own, model.before.copy(), model.after.copy(), model.given)
            gathered, count = [np.full(mine.after.shape, 1e-2, np.float32), np.full(mine.before.shape, 1e-2, np.float32)], 0
            for batch in batches:
                for first in range(0, batch.num_rows, 500):
                    count += mine.train([tokens(value) for value in batch.column(0).slice(first, 500).to_pylist()], gathered, rate)
            if count:
                rows = np.vstack([mine.after, np.column_stack([mine.before, np.zeros(len(mine.before), np.float32)])])
                changed = np.flatnonzero(np.concatenate([(mine.after != model.after).any(axis=1), (mine.before != model.before).any(axis=1)]))
                yield pa.RecordBatch.from_arrays([pa.array(changed), pa.array(np.full(len(changed), count)), *map(pa.array, np.ascontiguousarray(rows[changed].T))],
                                                 names=["place", "tokens", *names])

        schema = "place long, tokens long, " + ", ".join(f"{name} float" for name in names)
        mean = [(F.sum(F.col(name) * F.col("tokens")) / F.sum("tokens")).cast("float").alias(name) for name in names]
        rows = texts.select(F.col(text).cast("binary")).mapInArrow(train, schema).groupBy("place").agg(*mean).toPandas()
        vectors, place, forks = rows[names].to_numpy(np.float32), rows["place"].to_numpy(np.int64), len(model.after)
        model = Model(own, model.before.copy(), model.after.copy(), tree)
        model.after[place[place < forks]] = vectors[place < forks]
        model.before[place[place >= forks] - forks] = vectors[place >= forks, :-1]
    return model


def score_texts(documents: DataFrame, training: Column, text: str = "text", columns: list[str] | None = None, rounds: int = 1,
                rate: float = 0.1) -> DataFrame:
    """Add language-model scores to ``columns`` (by default all) of every document, learning from those where ``training``.

    ``n_tokens`` counts words and the end; ``n_known`` those seen in training;
    ``train_tokens`` all training tokens. ``base_score`` is the log10 chance
    under add-one word counts, ``score`` that under the model. Null texts are
    empty. Columns of these names are replaced; repeated rows are scored one by one.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    texts = documents.where(training)
    words = count_words(texts, text)
    total = words.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    least = max(2, math.ceil(OWN_SHARE * math.sqrt(total["tokens"])))
    size = words.where(F.col("uses") >= least).count()
    frequent = words.orderBy(F.desc("uses"), "word").limit(max(KNOWN_WORDS, size)).toPandas()
    known = {word.encode(): int(uses) for word, uses in zip(frequent["word"], frequent["uses"])}
    own = tuple(known)[:size]
    logs = {word: math.log10(uses + 1) for word, uses in known.items()}
    shares = max(1, size // CLASSES)

    @F.arrow_udf("int")
    def output(values: pa.Array) -> pa.Array:
        outputs = Outputs(own, shares)
        return pa.array([outputs[value.encode()] for value in values.to_pylist()], pa.int32())

    uses, kinds = np.zeros(size + CLASSES * shares), np.zeros(size + CLASSES * shares)
    summed = words.select(output("word").alias("output"), "uses").groupBy("output").agg(F.sum("uses").alias("uses"), F.count("*").alias("kinds")).toPandas()
    uses[summed["output"]], kinds[summed["output"]] = summed["uses"], summed["kinds"]
    model = _fit(texts, text, own, uses + 1, rounds, rate)
    # What a class divides its words' counts by.
    shared = np.log10(uses + kinds + 1)
    shared = shared.tolist()

    @F.arrow_udf(_SCORED)
    def score(values: pa.Array) -> pa.Array:
        outputs, rows = model.outputs, []
        for first in range(0, len(values), 500):
            parts = [tokens(value) for value in values.slice(first, 500).to_pylist()]
            chances = model.log_chances(parts) / np.log(10)
            place = 0
            for part in parts:
                rest, counted, within = {}, 0.0, 0.0
                for word, times in Counter(part).items():
                    log = logs.get(word)
                    if log is None:
                        rest[word], log = times, 0.0
                    counted += times * log
                    number = outputs[word]
                    if number >= size:
                        within += times * (log - shared[number])
                rows.append({"n_tokens": len(part), "n_known": len(part) - sum(rest.values()), "counted": float(counted),
                             "model": float(chances[place:place + len(part)].sum() + within), "words": list(rest), "uses": list(rest.values())})
                place += len(part)
        return pa.array(rows, _SCORED_TYPE)

    kept = documents.drop(*added)
    scored = stage_table(kept.select(F.struct(*(columns or kept.columns)).alias("document"), F.monotonically_increasing_id().alias("row"),
                                     score(F.col(text).cast("binary")).alias("own")), "scored-texts")
    rare = (scored.select("row", F.explode(F.arrays_zip("own.words", "own.uses")).alias("rare"))
            .select("row", F.col("rare.words").alias("word"), F.col("rare.uses").alias("times"))
            .join(words.where(F.col("uses") <= min(known.values(), default=0)), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("uses") + 1)).alias("counted"), F.sum("times").alias("times")))
    joined = scored.join(rare, "row", "left")
    counted = F.coalesce("counted", F.lit(0.0))
    return joined.select(
        "document.*", "own.n_tokens", (F.col("own.n_known") + F.coalesce("times", F.lit(0))).alias("n_known"),
        F.lit(int(total["tokens"])).cast("long").alias("train_tokens"),
        (F.col("own.counted") + counted - F.col("own.n_tokens") * F.log10(F.lit(float(total["tokens"] + total["words"] + 1)))).alias("base_score"),
        (F.col("own.model") + counted).alias("score"))
