"""All pipeline stages on a small table with nulls, repeated rows, clashing column names and a map."""

from __future__ import annotations

import corpus_pipeline
from tagcast.llm.queries import table

SCHEMA = "doc_id long, text string, component_id string, n_shingles int, n_hit string, items string, words map<string,int>"


def row(number, text):
    return number, text, "own", 5, "own", None, {"a": 1}


def test_stages_keep_columns_and_one_copy(spark, small_dir):
    good = " ".join(f"word{number}" for number in range(60))
    leaked = table(spark, small_dir, "benchmark").where("length(text) > 80").first()["text"]
    # The password is made up for the test.
    rows = [row(1, good), row(1, good), row(2, good + " more"), row(None, good), row(None, "alone here"), row(None, "alone here"), row(3, None), row(4, ""),
            row(5, leaked), row(6, 'set password = "Abc123xyz" now')]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_one_copy(spark, docs, small_dir)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == sorted([(1, good), (0, "alone here"), (3, ""), (4, ""), (5, leaked), (6, rows[-1][1])])
    clean = corpus_pipeline.drop_leaks(spark, kept, small_dir)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {None, 1, 3, 4, 6}
    hidden = {r.doc_id: r for r in corpus_pipeline.hide_secrets(spark, clean, small_dir).collect()}
    assert hidden[1].text == good and "Abc123xyz" not in hidden[6].text
    assert all((r.component_id, r.n_hit, r.words) == ("own", "own", {"a": 1}) for r in hidden.values())
    encoded = corpus_pipeline.encode(spark, clean, small_dir)
    assert {r.doc_id: bool(r.token_ids) for r in encoded.collect()} == {None: True, 1: True, 3: False, 4: False, 6: True}
    assert corpus_pipeline.keep_good(spark, docs, small_dir).columns == docs.columns


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.collect() == []
