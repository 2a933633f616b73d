"""Align the tokens of two tokenizers over a corpus, and score every link by how many documents have it.

Both tokenizers cut the same bytes.  Wherever tokens of both end, a group ends; within a group every token
of one is linked with every token of the other.  A link's score is the number of documents, in the whole
corpus, in which the two token ids are linked anywhere.

The scores come from an inverted index.  Documents are dealt into chunks, and for each pair of ids a chunk
keeps bitmaps of its documents, of which only words with a set bit are stored: bitmap k has the documents
whose number of links has bit k set.  Merged with OR they are the documents that hold the pair, and their
set bits are counted.  Counts are added up per pair over all chunks, since no document is in two, and
return to the chunks, where the bitmaps deal them out to the documents.

Text is cut before a space or line end that follows a visible character: no token of either tokenizer
crosses such a place, so each distinct part is tokenized once and remembered.

Defined results: a text that is NULL or empty, or that a tokenizer does not give back byte by byte, has no
tokens, no groups and no links; repeated rows are documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starmart.llm.work_tables import stored

#: Documents and characters after which a chunk is closed.
CHUNK_DOCUMENTS = 4096
CHUNK_CHARS = 4 << 20
#: Chunks in a stored file.  Spark reads the arrays of a file's rows together, thousands of rows at a time.
CHUNKS_IN_FILE = 4
#: Characters that are aligned at a time, so that a long text is never in memory as parts.
SLICE_CHARS = 1 << 18
#: Distinct parts, and characters of these and of their groups, after which a worker starts to forget.
REMEMBERED_PARTS = 150_000
REMEMBERED_CHARS = 16 << 20
#: New parts that are tokenized as one text.
PARTS_AT_ONCE = 200

_PART_END = re.compile(r"(?<=\S)(?=[ \n])")
_WIDE_SPACE = re.compile(r"\s\s")


class Tokenizers(NamedTuple):
    """The files of a byte-level tokenizer and of a piece tokenizer with byte fallback."""

    byte_level: str
    pieces: str


def byte_of_character() -> dict[str, int]:
    """The byte for which each character stands in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, all other bytes for characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _with_space(part: str) -> str:
    return part if part[:1].isspace() else " " + part


class _Flat:
    """Lists of whole numbers, stored one after another."""

    def __init__(self, columns: int):
        self._values = [array("q") for _ in range(columns)]
        self._ends = array("q", [0])

    def add(self, counts: np.ndarray, *values: np.ndarray) -> None:
        """Append one list for each of ``counts``; each column's values lie one after another."""
        self._ends.frombytes((self._ends[-1] + np.cumsum(counts)).astype(np.int64).tobytes())
        for own, new in zip(self._values, values, strict=True):
            own.frombytes(new.astype(np.int64).tobytes())

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The length of each list at ``places``, and each column's values of these lists in order."""
        ends = np.frombuffer(self._ends, dtype=np.int64)
        starts, counts = ends[places], ends[places + 1] - ends[places]
        index = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        if not len(index):
            return counts, [np.zeros(0, np.int64) for _ in self._values]
        return counts, [np.frombuffer(own, dtype=np.int64)[index] for own in self._values]


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights[order], first) if len(keys) else weights


class Aligner:
    """Remembers the groups and links of parts of text already seen."""

    def __init__(self, files: Tokenizers):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(files.byte_level)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_file=files.pieces)
        byte = byte_of_character()
        self._a_bytes = [bytes([byte[c] for c in token]) for token in map(self._a.id_to_token, range(self._a.get_vocab_size()))]
        self._a_lengths = np.array(list(map(len, self._a_bytes)))
        self.b_size = self._b.get_piece_size()
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self.b_size)))
        ]
        self._b_lengths = np.array(list(map(len, self._b_bytes)))
        (self._space,) = (i for i, piece in enumerate(self._b_bytes) if piece == b" " and not self._b.is_byte(i))
        self._numbers = pa.array(list(map(str, range(max(len(self._a_bytes), self.b_size)))))
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._texts: list[str | None] = []
        self._links = _Flat(2)
        self._totals = _Flat(4)
        self._chars = 0

    def _b_ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; the tokenizer puts a space in front of what it is given."""
        found = self._b.encode([text[1:] if text[0] == " " else text for text in texts], num_threads=1)
        return [ids[1:] if text[0] != " " else ids or [self._space] for text, ids in zip(texts, found, strict=True)]

    def _tokenized(self, runs: list[list[str]]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Both tokenizers' ids of each run of parts; none for a part that one of them does not give back."""
        texts = ["".join(map(_with_space, run)) for run in runs]
        encodings = self._a.encode_batch_fast(texts, add_special_tokens=False)
        for run, text, encoding, b_ids in zip(runs, texts, encodings, self._b_ids(texts), strict=True):
            a_ids = encoding.ids
            if b"".join([self._b_bytes[i] for i in b_ids]) == b"".join([self._a_bytes[i] for i in a_ids]) == text.encode():
                yield run, a_ids, b_ids
            elif len(run) > 1:
                yield from self._tokenized([[part] for part in run])
            else:
                yield run, [], []

    def _learn(self, unseen: list[str]) -> None:
        """Tokenize new parts.  Those that end in a visible character are joined, which changes no token."""
        closed = [part for part in unseen if part and not part[-1].isspace()]
        runs = [closed[i: i + PARTS_AT_ONCE] for i in range(0, len(closed), PARTS_AT_ONCE)]
        found = list(self._tokenized(runs + [[part] for part in unseen if not part or part[-1].isspace()]))
        parts = [part for run, ids, _ in found if ids for part in run]
        if parts:
            self._add(parts, *(np.fromiter(chain.from_iterable(each), np.int64) for each in list(zip(*found, strict=True))[1:]))
        refused = [part for run, ids, _ in found if not ids for part in run]
        self._place.update(zip(refused, range(len(self._place), len(self._place) + len(refused)), strict=True))
        self._texts += [None] * len(refused)
        self._chars += sum(map(len, refused))
        self._links.add(np.zeros(len(refused), np.int64), *[np.zeros(0, np.int64)] * 2)
        self._totals.add(np.ones(len(refused), np.int64), *[np.zeros(len(refused), np.int64)] * 4)

    def _add(self, parts: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Remember the groups and links of ``parts``, whose tokens are ``a`` and ``b``."""
        part_ends = np.cumsum(np.fromiter((len(_with_space(part).encode()) for part in parts), np.int64, len(parts)))
        a_ends, b_ends = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        part_of_group = np.searchsorted(part_ends, ends)

        # Each distinct id of a group once, with how often it occurs there: a stretch that never aligns
        # stays small.
        a_keys, a_times = _counted(a_group * len(self._a_lengths) + a, np.ones(len(a), np.int64))
        b_keys, b_times = _counted(b_group * self.b_size + b, np.ones(len(b), np.int64))
        b_in_group = np.bincount(b_keys // self.b_size, minlength=len(ends))
        before = np.cumsum(b_in_group) - b_in_group
        group = a_keys // len(self._a_lengths)
        times = b_in_group[group]
        partner = np.repeat(before[group] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        pair = np.repeat(a_keys % len(self._a_lengths), times) * self.b_size + b_keys[partner] % self.b_size
        links = np.repeat(a_times, times) * b_times[partner]
        owner = np.repeat(part_of_group[group], times)

        n_a, n_b, n_groups, n_pairs = (
            np.bincount(of, minlength=len(parts)) for of in (part_of_group[a_group], part_of_group[b_group], part_of_group, owner))
        n_links = np.zeros(len(parts), np.int64)
        np.add.at(n_links, owner, links)
        self._links.add(n_pairs, pair, links)
        self._totals.add(np.ones(len(parts), np.int64), n_a, n_b, n_groups, n_links)
        self._place.update(zip(parts, range(len(self._place), len(self._place) + len(parts)), strict=True))
        texts = self._group_texts(np.concatenate((a, b)), np.concatenate((2 * a_group, 2 * b_group + 1)), n_a + n_b)
        self._texts += texts
        self._chars += sum(map(len, parts)) + sum(map(len, texts))

    def _group_texts(self, ids: np.ndarray, side: np.ndarray, counts: np.ndarray) -> list[str]:
        """Each part's groups as text, such as ``1,2|3;4|5;``, from the side (two to a group) of every id."""
        order = np.argsort(side, kind="stable")
        side = side[order]
        step = np.diff(side, append=side[-1:] + 2)
        mark = np.where(step == 0, 0, np.where((step == 1) & (side % 2 == 0), 1, 2))
        tokens = pc.binary_join_element_wise(self._numbers.take(pa.array(ids[order])), pa.array([",", "|", ";"]).take(pa.array(mark)), "")
        offsets = np.concatenate(([0], np.cumsum(counts)))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), "").to_pylist()

    def places(self, parts: list[str]) -> list[int]:
        """Where each part is remembered, after learning those that are new."""
        unseen = set(parts).difference(self._place)
        if unseen:
            self._learn(list(unseen))
        return list(map(self._place.__getitem__, parts))

    def groups(self, places: list[int]) -> str | None:
        """The groups of parts that follow each other, each with a semicolon after it; None if one has no tokens."""
        try:
            return "".join(map(self._texts.__getitem__, places))
        except TypeError:
            return None

    def links(self, document: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All links of parts, given with their documents, as (document, pair, number) and their totals.

        The last array has a row for each document up to the largest: tokens of both tokenizers, groups, links.
        """
        size = max(len(self._place), 1)
        keys, times = np.unique(document * size + place, return_counts=True)
        document, place = np.divmod(keys, size)
        totals = np.zeros((int(document.max(initial=-1)) + 1, 4), np.int64)
        for column, values in enumerate(self._totals.gather(place)[1]):
            np.add.at(totals[:, column], document, values * times)
        counts, (pair, links) = self._links.gather(place)
        return np.repeat(document, counts), pair, links * np.repeat(times, counts), totals

    def forget_if_full(self) -> None:
        if len(self._place) > REMEMBERED_PARTS or self._chars > REMEMBERED_CHARS:
            self._forget()


@lru_cache(maxsize=1)
def _aligner(files: Tokenizers) -> Aligner:
    return Aligner(files)


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of bounded length that end where a part ends."""
    start = 0
    while start < len(text):
        cut = _PART_END.search(text, start + SLICE_CHARS) if len(text) > start + SLICE_CHARS else None
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _parts(text: str) -> list[str]:
    """``text`` cut into parts.  A part without white space in front stands for itself after a space."""
    if text[0] != " " or _WIDE_SPACE.search(text):
        return _PART_END.split(text)
    return text[1:].replace("\n", " \n").split(" ")


class _Chunk:
    """Documents of a chunk, with the bitmaps of their pairs."""

    def __init__(self, aligner: Aligner):
        self._aligner = aligner
        self._ids, self._hashes, self._refused = [], [], set()
        self._totals = np.zeros((CHUNK_DOCUMENTS, 4), np.int64)
        self._entries = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self._waiting: list[tuple[int, list[str]]] = []
        self._chars = self._waiting_chars = 0

    def add(self, doc_id: object, text: str | None) -> None:
        self._ids.append(doc_id)
        self._hashes.append(None)
        for piece in _pieces(" " + text) if text else ():
            self._waiting.append((len(self._ids) - 1, _parts(piece)))
            self._waiting_chars += len(piece)
            if self._waiting_chars >= SLICE_CHARS:
                self._align()

    def full(self) -> bool:
        return len(self._ids) == CHUNK_DOCUMENTS or self._chars + self._waiting_chars >= CHUNK_CHARS

    def _align(self) -> None:
        """Link the tokens of the parts that wait."""
        owners = np.repeat([document for document, _ in self._waiting], [len(parts) for _, parts in self._waiting])
        places = self._aligner.places([part for _, parts in self._waiting for part in parts])
        start = 0
        for document, parts in self._waiting:
            groups = self._aligner.groups(places[start: start + len(parts)])
            start += len(parts)
            if groups is None:
                self._refused.add(document)
            elif self._hashes[document] is None:
                self._hashes[document] = hashlib.sha256(groups[:-1].encode())
            else:
                self._hashes[document].update(f";{groups[:-1]}".encode())
        document, pair, links, totals = self._aligner.links(owners.astype(np.int64), np.array(places, dtype=np.int64))
        self._totals[: len(totals)] += totals
        self._entries.append(_counted(pair * CHUNK_DOCUMENTS + document, links))
        if len(self._entries) > 32:
            self._entries = [_counted(*map(np.concatenate, zip(*self._entries, strict=True)))]
        self._aligner.forget_if_full()
        self._chars += self._waiting_chars
        self._waiting, self._waiting_chars = [], 0

    def row(self, number: int) -> pa.RecordBatch:
        """The chunk as one row; documents that a tokenizer does not give back are left without tokens."""
        self._align()
        keys, links = _counted(*map(np.concatenate, zip(*self._entries, strict=True)))
        pair, document = np.divmod(keys, CHUNK_DOCUMENTS)
        if self._refused:
            refused = list(self._refused)
            self._totals[refused] = 0
            kept = ~np.isin(document, refused)
            pair, document, links = pair[kept], document[kept], links[kept]
        pairs, at = np.unique(pair, return_inverse=True)
        planes = [_bitmaps(at[has], document[has], k * len(pairs)) for k in range(int(links.max(initial=0)).bit_length())
                  for has in [(links >> k) & 1 == 1]]
        place, bits = map(np.concatenate, zip(*planes, strict=True)) if planes else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        columns = [
            [number], [self._ids], *([column] for column in self._totals[: len(self._ids)].T),
            [["" if i in self._refused or not own else own.hexdigest() for i, own in enumerate(self._hashes)]],
            [pairs], [_holders(place, bits, len(pairs))], [place], [bits.view(np.int64)],
        ]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], _CHUNK_COLUMNS)


#: Words of 64 documents in a chunk's bitmap.
_BLOCKS = CHUNK_DOCUMENTS // 64


def _bitmaps(at: np.ndarray, document: np.ndarray, first_list: int) -> tuple[np.ndarray, np.ndarray]:
    """The bitmaps that hold ``document`` of list ``at`` (both in order): their words with a set bit and their places."""
    place = (at + first_list) * _BLOCKS + document // 64
    first = np.flatnonzero(np.diff(place, prepend=-1))
    bits = np.uint64(1) << (document % 64).astype(np.uint64)
    return place[first], np.bitwise_or.reduceat(bits, first) if len(first) else bits


def _holders(place: np.ndarray, bits: np.ndarray, n_pairs: int) -> np.ndarray:
    """How many documents hold each pair: the bits that are set in any of its bitmaps."""
    place = place % max(n_pairs * _BLOCKS, 1)
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    merged = np.bitwise_or.reduceat(bits[order], first) if len(first) else bits
    return np.bincount(place[first] // _BLOCKS, np.bitwise_count(merged), n_pairs).astype(np.int64)


_CHUNK_COLUMNS = ["chunk", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "digests", "pairs", "holders", "places", "bitmaps"]


def _pair_chunks(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """The inverted index: one row per chunk with its documents, pairs and bitmaps."""
    slim = docs.select("doc_id", "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        number = TaskContext.get().partitionId() << 32
        chunk = _Chunk(aligner)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                chunk.add(doc_id.as_py(), text.as_py())
                if chunk.full():
                    yield chunk.row(number)
                    number += 1
                    chunk = _Chunk(aligner)
        yield chunk.row(number)

    kinds = {"chunk": LongType(), "doc_ids": ArrayType(slim.schema["doc_id"].dataType), "digests": ArrayType(StringType())}
    schema = StructType([StructField(name, kinds.get(name, ArrayType(LongType()))) for name in _CHUNK_COLUMNS])
    return slim.mapInArrow(index, schema)


def _document_scores(chunk: pa.Table, scores: pa.Table) -> pa.Table:
    """A chunk's documents with ``n_best`` and ``count_sum``, dealt out by its bitmaps."""
    own = {name: chunk[name][0].values for name in _CHUNK_COLUMNS[1:]}
    n_pairs, n_documents = len(own["pairs"]), len(own["doc_ids"])
    counts, best = np.zeros(n_pairs, np.int64), np.zeros(n_pairs, np.int64)
    at = scores["at"].to_numpy()
    counts[at], best[at] = scores["documents"].to_numpy(), scores["best"].to_numpy()
    sums = np.zeros((CHUNK_DOCUMENTS, 2), np.int64)
    places, bitmaps = own["places"].to_numpy(), own["bitmaps"].to_numpy().view(np.uint64)
    for bit in range(64):
        place = places[(bitmaps >> np.uint64(bit)) & np.uint64(1) == 1]
        listed, block = np.divmod(place, _BLOCKS)
        plane, pair = np.divmod(listed, max(n_pairs, 1))
        for column, each in enumerate((best, counts)):
            np.add.at(sums[:, column], block * 64 + bit, each[pair] << plane)
    names = ["doc_ids", "n_a", "n_b", "n_groups", "n_links", "digests"]
    return pa.table([*(own[name] for name in names), *(pa.array(column) for column in sums[:n_documents].T)],
                    ["doc_id", *names[1:5], "groups_sha256", "n_best", "count_sum"])


def aligned_documents(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """One row per document with the sizes of its alignment and the scores of its links.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` links; ``n_best`` counts the links
    than which the first tokenizer's id has no more frequent one in the corpus, ``count_sum`` adds up the
    documents that hold each link's pair, and ``groups_sha256`` is a digest of all groups.
    """
    chunks = stored(_pair_chunks(docs, files), "token-pairs", rows_per_file=CHUNKS_IN_FILE)
    scores = pair_counts(chunks, _aligner(files).b_size)
    asked = chunks.select(F.col("chunk").alias("for_chunk"), F.posexplode("pairs").alias("at", "pair"))
    answers = asked.join(scores, "pair").select("for_chunk", "at", "documents", F.col("best").cast("long").alias("best"))
    sizes = [StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), *sizes, StructField("groups_sha256", StringType()),
        StructField("n_best", LongType()), StructField("count_sum", LongType()),
    ])
    return chunks.groupBy("chunk").cogroup(answers.groupBy("for_chunk")).applyInArrow(_document_scores, schema)


def pair_counts(chunks: DataFrame, b_size: int) -> DataFrame:
    """Each ``pair`` of ids with the ``documents`` that hold it, and whether its first id has no more frequent pair."""
    held = chunks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("held"))
    counts = held.groupBy(F.col("held.pairs").alias("pair")).agg(F.sum("held.holders").alias("documents"))
    first_id = Window.partitionBy(F.floor(F.col("pair") / b_size))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(first_id))
