"""Infilling examples, merge codes and ranked search against plain versions of their rules, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmgeo.llm import infilling, merge_coding, ranked_search
from firmgeo.llm.tokenizing import vocabulary_path

SCHEMA = "doc_id long, text string, output string, form string, n long"


def lines_of(rng: random.Random, n: int) -> str:
    words = ["the", "of", "Hahaha", "river", "Ñandú", "straße", "42", "x", "it's", "日本", "thing"]
    return "".join(" ".join(rng.choices(words, k=rng.randint(0, 12))) + rng.choice(["\n", "\n", " ", ".\n\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    out: list[str | None] = [lines_of(rng, rng.randint(0, 60)) for _ in range(150)]
    shared = lines_of(rng, 200)
    out += [shared, shared, "Before.\n" + shared, shared + "after", lines_of(rng, 40_000), "é" * 30_000, "a" * 30_000]
    return [*out, None, "", "\n", "\n\n", "one line", "one line\n", "a mark <M> inside", "<P>", "< P>", "x\r\ny\x1c z\x85w", "😀\n😀"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id\nat all", "", "", 1)], SCHEMA).repartition(3)


def example(doc_id, text: str | None, percent: int = 100) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    key = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_infilling_examples_match_plain_cutting(docs, percent):
    given = docs.select("doc_id", "text").collect()
    made = infilling.infilling_examples(docs, percent=percent)
    found = made.withColumn("restored", infilling.original_text(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((r.doc_id, *example(r.doc_id, r.text, percent)) for r in given)
    assert Counter((r.doc_id, r.restored) for r in found) == Counter((r.doc_id, r.text or "") for r in given)


def test_shared_passages_fall_into_equal_chunks():
    rng = random.Random(3)
    shared = lines_of(rng, 400).encode()
    pieces = []
    for text in (shared, b"another beginning " + shared):
        data = np.frombuffer(text, np.uint8)
        starts = infilling.chunk_starts(data, np.array([0, len(data)]))
        pieces.append({text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)})
    assert len(pieces[0]) > 10
    assert len(pieces[0] & pieces[1]) >= len(pieces[0]) - 2


def test_codes_and_decoded_texts_equal_the_library(docs, texts):
    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    coded = merge_coding.decode_documents(merge_coding.encode_documents(docs, path), path).collect()
    assert len(coded) == docs.count()
    for row in coded:
        ids = library.encode("no id\nat all" if row.doc_id is None else texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("special", [True, False])
def test_words_that_need_steps_back(special):
    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = not special
    rng = random.Random(9)
    texts = ["".join(rng.choices(["ha", "an", "in", "th", "the", "a", "aa", "é"], k=rng.randint(1, 14))) for _ in range(5000)]
    texts += ["aaaaaaa" * 50, "end<|endoftext|>Start <|startoftext|><|endoftext|>", "<|endoftext|>"]
    mine = merge_coding.MergeEncoder(path, special).encode(texts)
    assert [x.tolist() for x in mine] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_code_without_word_ends_equals_plain_merging():
    # A small made-up vocabulary in which equal merges overlap.
    merges = [("a", "b"), ("a", "a"), ("b", "a"), ("ab", "ab"), ("aa", "b"), ("aa", "aa"), ("ab", "a")]
    vocabulary = {t: i for i, t in enumerate(["a", "b", *("".join(m) for m in merges)])}
    code = merge_coding.MergeCode(vocabulary, merges, None)

    def merged(word: str) -> list[int]:
        parts = [*word]
        while pairs := [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if p in merges]:
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [vocabulary[p] for p in parts]

    words = ["".join("ab"[n >> k & 1] for k in range(size)) for size in range(1, 11) for n in range(2**size)]
    assert code.encode_words(words) == [merged(w) for w in words]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    bags = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n_docs, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text in items:
        scored = []
        for (doc, bag), n in zip(bags, sizes, strict=True):
            m = 25 + 75 * n * n_docs // max(total, 1)
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                for t, times in Counter(terms(text)).items() if t in bag)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def library() -> list[tuple]:
    """Short documents over few words, so that scores tie and a word stands in almost every text."""
    rng = random.Random(21)
    words = ["the", "The", "river", "old", "mill", "Ñandú", "x1", "stone", "bridge", *(f"w{i}" for i in range(60))]
    weights = [40, 10, *[3] * 7, *[1] * 60]
    rows = [(i * 3, " ".join(rng.choices(words, weights, k=rng.randint(1, 40)))) for i in range(900)]
    return [*rows, (5, None), (None, "old mill"), (8, ""), (11, "... !"), (14, "the " * 30_000 + "mill"), *((20_000 + i, "old stone bridge") for i in range(40))]


@pytest.mark.parametrize("shard", [ranked_search.SHARD_DOCUMENTS, 64])
def test_ranked_search_matches_scoring_every_document(spark, library, shard):
    items = [(1, "The old mill by the river"), (2, "old stone bridge, old stone"), (3, "w1 w2 w3 w1"), (4, None), (5, ""),
             (6, "unheard of"), (7, "the"), (8, "ÑANDÚ Ñandú"), (9, "w1 w2 w3 w1"), (None, "mill")]
    docs = spark.createDataFrame(library, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("clash"))
    found = ranked_search.ranked_documents(docs, queries, 10, shard_documents=shard)
    assert {tuple(r) for r in found.collect()} == ranked(library, items, 10)


def test_ranked_search_in_blocks_of_queries(spark, library):
    items = [(i, f"w{i} w{i + 1} the stone") for i in range(30)]
    docs = spark.createDataFrame(library, "doc_id long, text string")
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.ranked_documents(docs, queries, 3, block_bytes=100)
    assert {tuple(r) for r in found.collect()} == ranked(library, items, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "the mill")], "item_id long, text string")
    path = vocabulary_path("word_bpe_49k.json")
    assert not infilling.infilling_examples(none).collect()
    assert not merge_coding.decode_documents(merge_coding.encode_documents(none, path), path).collect()
    assert not ranked_search.ranked_documents(none, queries).collect()
    assert not ranked_search.ranked_documents(none.union(spark.createDataFrame([(1, "the")], none.schema)), queries.limit(0)).collect()
