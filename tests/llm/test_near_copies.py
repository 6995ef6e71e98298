"""Near copies against all pairs of a small made-up corpus."""

import random

from tagcast.llm.joins import connected_components
from tagcast.llm.near_copies import near_copies


def plain(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(x for x in (least.get(find(i)), doc_id) if x is not None) if (doc_id, least.get(find(i))) != (None, None) else None
    return sorted((str(row[0]), row[1] or "", len(sets[i]), least[find(i)]) for i, row in enumerate(rows))


def corpus(seed):
    draw = random.Random(seed)
    word = lambda: draw.choice("abcdefgh") + str(draw.randrange(400))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(draw.choice([3, 8, 40, 120]))] + (passage if draw.random() < 0.5 else [])
        for _ in range(draw.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rows = [(i * 3 % 1009, text.upper() if draw.random() < 0.3 else text) for i, text in enumerate(texts)]
    return rows + [(2000, None), (2001, ""), (2002, " \t"), (None, texts[0]), (None, "only here"), rows[0], (2003, "x y"), (2004, "X  y")]


def test_equals_all_pairs(spark):
    for seed in (1, 2, 3):
        rows = corpus(seed)
        table = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, Component_Id int").repartition(3)
        got = sorted((str(r["doc_id"]), r["text"] or "", r["n_shingles"], r["component_id"]) for r in near_copies(table).collect())
        assert got == plain(rows)
    assert near_copies(table.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 200 + i) for i in range(30)] + [(7, 7)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in out} == {**{i: 0 for i in range(41)}, 100: 100, **{200 + i: 100 for i in range(30)}}
    assert len(out) == 72
