"""Texts and columns that text operators could trip over, made up for the tests."""

from __future__ import annotations

import time

from emporia.llm import lines, passages, sentences

LINE = "one line of nine words that recurs in documents"
PASSAGE = "This passage has words enough to be found. It recurs in two documents with all of its words, and more than twenty of them."


def test_columns_named_like_inner_ones_stay(spark):
    rows = [(1, f"{LINE}\nown", "r1", "p1"), (2, f"{LINE}\nother", "r2", "p2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, places string")
    found = {r.doc_id: (r.text, r.removed, r.places, r.n_removed) for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {1: (f"{LINE}\nown", "r1", "p1", 0), 2: ("other", "r2", "p2", 1)}
    rows = [(1, PASSAGE, "r1", "p1"), (2, f"{PASSAGE}\nOther words.", "r2", "p2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, places string")
    found = {r.doc_id: (r.text, r.removed, r.places) for r in sentences.drop_repeated_passages(docs).collect()}
    assert found == {1: (PASSAGE, "r1", "p1"), 2: ("Other words.", "r2", "p2")}


def test_long_runs_of_full_stops_split_fast():
    began = time.perf_counter()
    text = b"." * 1_000_000 + b" end. Another one?! Last"
    found = sentences.split_sentences(text)
    assert b"".join(found) == text and len(found) == 4
    assert time.perf_counter() - began < 5


def test_kept_text_is_what_is_left(spark, odd_dir):
    texts = {(r.doc_id, len((r.text or "").encode())): r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = passages.documents_without_repeated_passages(spark, odd_dir).collect()
    assert any(r.n_removed for r in found)
    for row in found:
        if not row.n_removed:
            assert row.kept_text == (texts[row.doc_id, row.n_bytes] or "")
        else:
            assert len(row.kept_text.replace("�", "").encode()) <= row.n_bytes - row.n_removed
