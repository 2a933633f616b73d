"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries, ranked_search


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def all_scores(documents, items, top):
    """(item, rank, doc_id, score) by scoring all documents; both are lists of (id, text)."""
    counts = [(i, Counter(_terms(text))) for i, text in documents]
    counts = [(i, own) for i, own in counts if own]
    n_all, length = len(counts), sum(own.total() for _, own in counts)
    holders = Counter(term for _, own in counts for term in own)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, own in counts:
            m = 25 + 75 * own.total() * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in _terms(text) if t in own)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def _rows(df):
    return sorted((row.item_id, row.rank, row.doc_id, row.score) for row in df.collect())


@pytest.mark.parametrize("copies", [0, 60])
def test_equal_to_scoring_everything(spark, monkeypatch, copies):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 7)
    draw = random.Random(copies)
    vocabulary = [f"w{int(draw.paretovariate(0.6))}" for _ in range(400)] + ["Ünder", "é😀", "don't"]
    documents = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 40, 400])))) for i in range(300)]
    documents += [(1000 - i, documents[7][1]) for i in range(copies)]
    documents += [(2000, None), (2001, ""), (2002, "... !"), (2003, "w1 " * 3000), (2004, documents[3][1])]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 3, 30])))) for i in range(18)]
    items += [(50, documents[7][1]), (51, None), (52, "nowhere to be found"), (53, "w1 w1 W1")]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string").withColumns({c: F.lit(None).cast("int") for c in ("key", "query", "score", "bits")})
    asked = spark.createDataFrame([*items, items[0]], "item_id bigint, text string").withColumn("rank", F.lit(1))
    assert _rows(ranked_search.best_documents(docs, asked, top=10)) == all_scores(documents, items, 10)


def test_sample(spark, sf0001):
    documents, items = (
        [tuple(row) for row in spark.read.parquet(f"{sf0001}/{table}.parquet").select(key, "text").collect()]
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert _rows(queries.benchmark_best_documents(spark, sf0001)) == all_scores(documents, items, 10)


def test_empty_and_repeated(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, "one")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "two")], "item_id bigint, text string")
    assert ranked_search.best_documents(docs.limit(0), asked).collect() == []
    assert ranked_search.best_documents(docs, asked.limit(0)).collect() == []
    assert [(row.rank, row.doc_id) for row in ranked_search.best_documents(docs, asked).orderBy("rank").collect()] == [(1, 1), (2, 1)]


def test_signatures_never_miss_a_term(spark):
    """Bounds hold for every document, and most documents without a query's terms are excluded."""
    draw = random.Random(4)
    documents = [(i, " ".join(f"t{draw.randrange(3000)}" for _ in range(draw.randrange(1, 300)))) for i in range(500)]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string")
    counts = {i: Counter(text.split()) for i, text in documents}
    group = [ranked_search.Query(i, i, Counter(documents[i][1].split()[:5])) for i in range(20)]
    holders = Counter(term for own in counts.values() for term in own)
    scorer = ranked_search._Scorer(group, 500, sum(own.total() for own in counts.values()), holders)
    keys = {row.key: row.doc_id for row in ranked_search._keyed(docs).select("key", "doc_id").collect()}
    claimed = held = 0
    for block in ranked_search.signature_blocks(docs).collect():
        for number, bounds in scorer.bounds(block.asDict()):
            for key, bound in zip(block["keys"], bounds, strict=True):
                exact = scorer.exact(number, counts[keys[key]])
                assert bound >= exact
                claimed, held = claimed + (bound > 0), held + (exact > 0)
    assert held <= claimed < held + 0.2 * 20 * 500
