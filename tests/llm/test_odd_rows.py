"""Repeated rows and rows without ids, made up for the tests."""

from __future__ import annotations

from collections import Counter

from firmgeo.llm.mixing import mix_sources
from firmgeo.llm.token_files import read_token_files, write_token_files
from firmgeo.llm.tokenizing import vocabulary_path
from firmgeo.llm.warc import resolve_revisits


def test_a_mix_keeps_repeated_rows(spark):
    rows = [(1, "a", ""), (1, "a", ""), (1, "a", None), (2, "a", "x y"), (2, "a", "x y"), (None, None, " "), (None, None, " ")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter({(1, 0): 3, (2, 2): 2, (None, 0): 2})


def test_token_files_without_some_ids(spark, tmp_path):
    docs = spark.createDataFrame([(3, "c"), (None, "lost"), (1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    files = write_token_files(docs, str(tmp_path), vocabulary_path("byte_bpe_50k.json"))
    found = read_token_files(str(tmp_path), files).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in found] == [(1, 0, 2), (1, 2, 2), (2, 4, 1), (3, 5, 2)]


def test_revisits_with_repeated_and_missing_ids(spark):
    pages = [(2, "u", "same"), (1, "u", "same"), (1, "u", "same"), (None, "u", "same"), (3, "u", "own"), (4, "u", None), (5, "u", "")]
    found = resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert Counter((r["page_id"], r["refers_to"]) for r in found.collect()) == Counter({(2, 1): 1, (1, None): 2, (None, 1): 1, (3, None): 1, (4, None): 1, (5, 4): 1})
