"""Licence templates: automata against expanded wordings, places against plain word search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import licenses, queries
from starmart.llm.license_templates import PHRASES, TEMPLATES, Template

PHRASE_LABELS = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def mentions(text):
    """(start, label) of every phrase whose words stand consecutively."""
    words = words_of(text)
    return sorted((i, label) for phrase, label in PHRASE_LABELS.items()
                  for i in range(len(words)) if words[i: i + len(phrase.split())] == phrase.split())


# Texts made up for the test.
ODD = [
    None, "", "...", "MIT License", "mit-license; mit\nLICENSE", "Admit License mit licenses", "cc by cc by-nc CC0 by",
    "GNU General Public Licence", "gnu general gnu general public license", "éMIT License", "İ mit license", "mit license " * 3000,
    "Released under the terms of the MIT License.", "Licensed under the Apache License, Version 2.0.",
]


def test_phrases_equal_brute_force(spark):
    draw = random.Random(2)
    vocabulary = [*" ".join(PHRASE_LABELS).split(), "the", "-", "\n", "License,"]
    texts = dict(enumerate([*ODD, *(" ".join(draw.choices(vocabulary, k=80)) for _ in range(60)), ODD[3]]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumns({"places": F.lit(1), "n_words": F.lit(None)})
    rows = licenses.license_places(docs, PHRASES).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_words == len(words_of(texts[row.doc_id]))
        assert sorted((p.first_word, p.label) for p in row.places) == mentions(texts[row.doc_id])
    assert licenses.license_places(docs.limit(0), PHRASES).count() == 0


def test_query_on_sample(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    for row in queries.document_licenses(spark, sf0001).collect():
        found = mentions(texts[row.doc_id])
        starts = [start for start, _ in found]
        assert (row.n_base, row.first_word, row.last_word) == (len(found), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def _wordings(template, draw):
    """A random text that the template allows."""
    out, skip = [], False
    for i, part in enumerate(re.split(r"<<(.*?)>>", template.text)):
        if i % 2 == 0:
            out += [] if skip else part.split()
            skip = False
        elif part == "beginOptional":
            skip = draw.random() < 0.5
        elif part.startswith("var"):
            settings = dict(s.split("=", 1) for s in part.split(";")[1:])
            fits = {"v?[0-9]+": "3", "[0-9]+": "2", "1|a": "1", "2|b": "b", "3|c": "3"}
            word = fits.get(settings.get("match"), settings.get("match", "Someone").split("|")[0])
            out += [word] * draw.randint(0, int(settings["words"]))
    return out


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.name)
def test_templates_accept_their_wordings_and_no_other(template):
    draw = random.Random(1)
    scanner = licenses.Scanner([template])
    for _ in range(20):
        text = _wordings(template, draw)
        n_words = len(words_of(" ".join(text)))
        n_total, found = scanner.places(" ".join(["before", *text]).encode())
        assert n_total == n_words + 1 and [place[1:] for place in found] == [(1, n_words)]
        # One mandatory word fewer: the template's second word is always mandatory.
        assert scanner.places(" ".join(text[:1] + text[2:]).encode())[1] == []


def test_nested_optional_and_bounded_replaceable_regions():
    automaton = licenses.Automaton("a b <<beginOptional>>c <<beginOptional>>d<<endOptional>> e<<endOptional>> <<var;words=2>> z")

    def accepted(text):
        return automaton.accepted(text.encode().split())

    assert [accepted(t) for t in ("a b z", "a b c e z", "a b c d e z", "a b x z", "a b c e x y z", "a b z z z")] == [3, 5, 6, 4, 7, 5]
    assert [accepted(t) for t in ("a b", "a b x y w z", "a b d e x y z", "a c z")] == [0, 0, 0, 0]
    with pytest.raises(ValueError):
        licenses.Automaton("one <<var;words=1>> two")
    with pytest.raises(ValueError):
        licenses.Scanner([Template("short", "short", "word")])
