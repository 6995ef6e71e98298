"""Byte-level BPE: equal to the tokenizer library, and exact round trips."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagcast.llm.byte_bpe import ByteBpe, encode_documents, read_ranks

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")


@pytest.fixture(scope="module")
def small_leaves():
    with open(RANKS, "rb") as ranks:
        return ByteBpe(read_ranks(ranks.read()), leaf_chars=5)


def expected(bpe: ByteBpe, text: str) -> list[int]:
    return bpe._bpe.encode_ordinary(text)


@settings(max_examples=600, deadline=None)
@given(text=st.text(st.sampled_from("aetx  \n\t'sé1.,! \x1c日"), max_size=90) | st.text(max_size=60))
def test_tree_equals_the_library_and_round_trips(small_leaves, text):
    ids = small_leaves.encode(text)
    assert ids.tolist() == expected(small_leaves, text)
    assert small_leaves.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 5000, " " * 3000 + "word", "word" + "\n" * 3000, "don't stop " * 300, "é日1" * 900])
def test_long_runs(small_leaves, text):
    assert small_leaves.encode(text).tolist() == expected(small_leaves, text)


@pytest.mark.parametrize("blank", [" ", "\n", "\u2003"])
def test_blanks_longer_than_the_library_can_match(blank):
    with open(RANKS, "rb") as ranks:
        bpe = ByteBpe(read_ranks(ranks.read()))
    text = "a" + blank * 1_000_000 + "b"
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_documents_keep_their_rows_and_columns(spark):
    rows = [(1, "the end's here", "x"), (1, "the end's here", "x"), (None, None, "y"), (3, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, Token_Ids string")
    out = encode_documents(table, RANKS).collect()
    assert len(out) == 4
    for row in out:
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
        assert bool(row["token_ids"]) == bool(row["text"])
    assert encode_documents(table.limit(0), RANKS).count() == 0
