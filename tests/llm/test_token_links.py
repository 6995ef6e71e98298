"""Token links against the tokenizer libraries and a comparison of all tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagcast.llm.token_links import group_links, groups, link_tokens, overlaps

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not (os.path.exists(BYTES) and os.path.exists(PIECES)), reason="TOKENIZER_DIR lacks the vocabularies")

TEXTS = ["The quick brown fox", "The quick brown fox jumps.", "naïve  café, 12345 日本語\n\ttabs ", "The end<|endoftext|></s> is  near", "", None, " ",
         "under▁score", "a" * 70 + " " * 40 + "b \n\n", "don't stop", "The quick brown fox"]


def spans(widths: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(widths).tolist()
    return list(zip([0, *ends], ends))


def by_comparison(texts: list[str | None]) -> list[tuple]:
    a_library, b_library = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_library.encode_special_tokens = True
    read = []
    for text in texts:
        if not text or "▁" in text:
            read.append(None)
            continue
        encoded = a_library.encode(" " + text, add_special_tokens=False)
        b_ids = b_library.encode(text)
        b_widths = [1 if b_library.is_byte(number) else len(b_library.id_to_piece(number).replace("▁", " ").encode()) for number in b_ids]
        a_spans, b_spans = spans([len(token) for token in encoded.tokens]), spans(b_widths)
        links = [(x, y) for x, (a, b) in zip(encoded.ids, a_spans) for y, (c, d) in zip(b_ids, b_spans) if max(a, c) < min(b, d)]
        written, cut = [], 0
        for end in sorted({end for _, end in a_spans} & {end for _, end in b_spans}):
            sides = [",".join(str(number) for number, (start, _) in zip(ids, places) if cut <= start < end)
                     for ids, places in ((encoded.ids, a_spans), (b_ids, b_spans))]
            written.append("|".join(sides))
            cut = end
        read.append((len(encoded.ids), len(b_ids), written, links))
    counts = Counter(pair for found in read if found for pair in set(found[3]))
    most = defaultdict(int)
    for (a, _), count in counts.items():
        most[a] = max(most[a], count)
    return [(n_a, n_b, len(written), ";".join(written), len(links), sum(counts[pair] for pair in links), sum(counts[pair] == most[pair[0]] for pair in links))
            for n_a, n_b, written, links in (found or (0, 0, [], []) for found in read)]


@pytest.mark.parametrize("known", [1_000_000, 3])
def test_links_equal_a_comparison_of_all_tokens(spark, known):
    table = spark.createDataFrame([(number, text, "own") for number, text in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    found = {row["doc_id"]: row["links"] for row in link_tokens(table, BYTES, PIECES, known_pairs=known).collect()}
    names = ("n_a", "n_b", "n_groups", "groups", "n_links", "count_sum", "n_best")
    assert [tuple(found[number][name] for name in names) for number in range(len(TEXTS))] == by_comparison(TEXTS)


def test_products_of_incidences():
    a, b = np.array([2, 2, 3]), np.array([1, 3, 1, 2])
    rows, columns, shared = overlaps(a, b)
    assert list(zip(rows.tolist(), columns.tolist(), shared.tolist())) == [(0, 0, 1), (0, 1, 1), (1, 1, 2), (2, 2, 1), (2, 3, 2)]
    first, second = group_links(*groups(a, b))
    assert list(zip(first.tolist(), second.tolist())) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (2, 3)]


def test_empty_table(spark):
    assert link_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).collect() == []
