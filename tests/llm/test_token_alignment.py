"""Cross-tokenizer alignment against whole texts encoded at once."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries, token_alignment
from tests.llm.alignment_brute_force import alignments

# Texts made up for the test: white space of all kinds, special tokens' names, bytes without a piece, long
# stretches whose tokens rarely align, and the piece tokenizer's own space character.
ODD = [
    None, "", " ", "  ", "a", "a ", " a", "a  b", "a\nb", "a\n b", "\na", "a\n\nb\n", "tab\t x \r\n y", "one▁two", "<|endoftext|> <s> <0x41>",
    "é😀 ñ\x0bß x　y   z", "\0 a\0", "x" + "ab" * 5000, "a" * 3001, "漢字かな交じり文", "same words same words", "same words same words",
]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _files():
    import os
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.Tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def _check(rows, texts):
    expected = alignments(list(texts.values()))
    got = {row.doc_id: tuple(row[c] for c in COLUMNS) for row in rows}
    assert got == dict(zip(texts, expected, strict=True))


def test_odd_texts(spark):
    draw = random.Random(5)
    words = ["stone", "river", "Über", "x1", "(and", "so)", "\n", " ", "don't", "3.14"]
    mixed = [" ".join(draw.choices(words, k=60)) for _ in range(40)]
    texts = dict(enumerate([*ODD, *mixed]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumns(
        {name: F.lit(None).cast("int") for name in ("chunk", "pair", "pairs", "n_a", "documents")})
    _check(token_alignment.aligned_documents(docs, _files()).collect(), texts)


def test_a_space_before_other_white_space_is_kept(spark):
    # Texts made up for the test.
    texts = dict(enumerate(["\t", "a \tb", "a \r\nb", "one \xa0two", "\x0bx y", "end \t", "a \x1cb", "a\tb c\nd"]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    _check(token_alignment.aligned_documents(docs, _files()).collect(), texts)


def test_sample(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    _check(queries.document_alignments(spark, sf0001).collect(), texts)


@pytest.mark.parametrize("setting", ["SLICE_CHARS", "CHUNK_DOCUMENTS", "REMEMBERED_PARTS"])
def test_small_slices_chunks_and_memory_change_nothing(monkeypatch, setting):
    """Long texts in pieces, many chunks and forgotten parts give the same bitmaps."""
    aligner = token_alignment.Aligner(_files())

    def links_of():
        found = {}
        chunk = token_alignment._Chunk(aligner)
        rows = []
        for i, text in enumerate(ODD):
            chunk.add(i, text)
            if chunk.full():
                rows.append(chunk.row(0))
                chunk = token_alignment._Chunk(aligner)
        for row in [*rows, chunk.row(0)]:
            found.update(zip(row["doc_ids"][0].as_py(), zip(row["n_links"][0].as_py(), row["digests"][0].as_py(), strict=True), strict=True))
        return found

    whole = links_of()
    monkeypatch.setattr(token_alignment, setting, {"SLICE_CHARS": 3, "CHUNK_DOCUMENTS": 64, "REMEMBERED_PARTS": 1}[setting])
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 50)
    assert links_of() == whole


def test_long_parts_are_forgotten_before_they_fill_the_memory():
    """Text without spaces has few parts, but each is long and never comes back."""
    aligner = token_alignment.Aligner(_files())
    chunk = token_alignment._Chunk(aligner)
    draw = random.Random(3)
    for i in range(120):
        chunk.add(i, "\n".join("".join(map(chr, draw.choices(range(0x4E00, 0x5A00), k=200))) for _ in range(50)))
    assert 0 < sum(chunk.row(0)["n_links"][0].as_py())
    assert sum(len(groups) for groups in aligner._texts if groups) <= 16 << 20


def test_empty_and_repeated(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two")], "doc_id bigint, text string")
    assert token_alignment.aligned_documents(docs.limit(0), _files()).count() == 0
    rows = token_alignment.aligned_documents(docs, _files()).collect()
    assert len(rows) == 2 and all(row.count_sum == 2 * row.n_links for row in rows)
