"""Removal of repeated strings against a search over all strings."""

from __future__ import annotations

import random

from tagcast.llm.repeats import MATCH_BYTES, remove_repeats

SCHEMA = "doc_id long, text string, kept string"


def by_search(rows: list[tuple[int, str]]) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen: dict[bytes, tuple[int, int]] = {}
    texts = sorted((number, (text or "").encode()) for number, text in rows)
    for number, data in texts:
        for start in range(len(data) - MATCH_BYTES + 1):
            seen.setdefault(data[start:start + MATCH_BYTES], (number, start))
    found = {}
    for number, data in texts:
        gone = [False] * (len(data) + 1)
        for start in range(len(data) - MATCH_BYTES + 1):
            if seen[data[start:start + MATCH_BYTES]] != (number, start):
                gone[start:start + MATCH_BYTES] = [True] * MATCH_BYTES
        spans, at = [], 0
        while at < len(data):
            end = at
            while gone[end]:
                end += 1
            if end > at:
                spans.append((at, end))
            at = end + 1
        found[number] = bytes(byte for byte, out in zip(data, gone) if not out), spans
    return found


def test_repeats_equal_a_full_search(spark):
    rng = random.Random(5)

    def letters(count: int) -> str:
        return "".join(rng.choice("abc é") for _ in range(count))

    passages = [letters(size) for size in (90, 99, 100, 101, 130, 400, 1000)]
    rows = [(number, letters(rng.randrange(60)).join(rng.choices(passages, k=rng.randrange(6)))) for number in range(0, 240, 2)]
    edited = list(passages[-1])
    for number in range(1, 60, 2):
        edited[rng.randrange(len(edited))] = "x"
        rows.append((number, "".join(edited)))
    rows += [(500, None), (501, ""), (502, "a" * 5000), (503, "ab" * 300), (504, rows[3][1]), (505, passages[5]), (506, passages[5])]
    found = {row["doc_id"]: (bytes(row["kept"]), [tuple(span) for span in row["removed"]])
             for row in remove_repeats(spark.createDataFrame([(*row, "own") for row in rows], SCHEMA).repartition(5)).collect()}
    assert found == by_search(rows)


def test_equal_and_missing_ids_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=300))
    rows = [(7, text, ""), (7, text, ""), (None, text, ""), (9, "short", "")]
    found = sorted((row["doc_id"] or 0, len(row["kept"])) for row in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(0, 0), (7, 300), (7, 300), (9, 5)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
