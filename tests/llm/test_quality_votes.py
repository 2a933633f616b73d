"""Votes of noisy labellers and insults learnt from flagged texts."""

import random

import numpy as np

from starmart.llm import quality_model


def test_single_bad_votes_stay_bad():
    # Most bad documents are bad for one reason only.
    patterns = np.array([[2, 2, 2, 2], [0, 2, 2, 2], [2, 0, 2, 2], [1, 1, 1, 1], [0, 0, 2, 1]])
    good = quality_model.pattern_probabilities(patterns, np.array([900.0, 40, 40, 10, 10]))
    assert (good > 0.5).tolist() == [True, False, False, True, False]


def test_insults_are_learnt_from_flagged_texts(spark):
    # Texts and insults made up for the test.
    some = random.Random(5)
    words = [a + b + c for a in ("ba", "lo", "mi", "ter", "su") for b in ("n", "ra", "ve", "d") for c in ("a", "en", "ing", "o", "ly")]

    def plain():
        return " ".join(some.choices(words, k=90)).capitalize() + ". "

    rows = [(n, plain() + ("Zorbel, such a vrankid!" if n % 4 == 0 else "Good trip."), n % 4 == 0) for n in range(120)]
    rows += [(n, "### $$ || " * 30 + plain(), False) for n in range(300, 320)]
    rows += [(200, None, False), (201, "", None), (202, "You idiot. " + plain() + "Stupid!", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, flagged boolean")
    flags = table.select("doc_id", "flagged").where("doc_id % 8 != 4")
    kept = {r.doc_id: r.kept for r in quality_model.quality_scores(table.drop("flagged"), flags).collect()}
    assert kept == {n: n < 120 and not flagged for n, _, flagged in rows}
