"""The best documents for each query by weighted shared terms, found through bit-sliced Bloom signatures.

Every document has a signature: a few bits for each of its terms, and further ones for terms that it has
twice or four times.  Signatures are stored sliced: one bitmap of documents for each bit position, so the
documents that may hold a term are the AND of a few bitmaps.  A signature may claim a term that is not
there but never misses one, so the sum of the weights of claimed terms bounds a document's score from above.

A search scores some documents with the highest bounds exactly.  The score that the last place has among
them is a lower limit for the last place overall; every document whose bound reaches it is scored exactly
from its text, and no other can be in the result.

Score of a document for a query: the sum over the query's terms, repeats included, of
``weight * (10**9 * tf // (1000 * tf + 8 * m))``, where ``weight = floor(1000 * ln((2N + 2) / (2 df + 1)))``
and ``m = 25 + 75 * n * N // L`` for n terms in the document and L terms in all N documents with terms.

Defined results: a NULL or empty text has no terms, is never found and finds nothing; repeated documents
are each ranked, repeated queries once; equal scores rank by ``doc_id``; empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from starmart.llm.byte_spans import mix
from starmart.llm.terms import term_counts
from starmart.llm.work_tables import document_key, stored

#: Queries that travel to the tasks together.
QUERIES_AT_ONCE = 1000
#: Occurrences from which a term has further bits.
LEVELS = (1, 2, 4)
#: Bits set for each term and level, and bit positions for each of them.
HASHES = 3
POSITIONS = 8
#: Documents in a block of slices, and bits that it may have.
BLOCK_DOCUMENTS = 1024
BLOCK_BITS = 1 << 25
#: Documents with the highest bounds that are scored first, as a multiple of the places wanted.
FIRST_SCORED = 3


class Query(NamedTuple):
    number: int
    item_id: object
    terms: dict[bytes, int]


def _positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """The bit positions of each hash, one row for each of its bits."""
    return np.stack([mix(hashes + np.uint64(i)) % np.uint64(width) for i in range(HASHES)]).astype(np.int64)


def _hashes(terms: list[bytes], level: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(term, level) for term in terms), np.uint64, len(terms))


class _Block:
    """Documents of similar size whose signatures have ``width`` bits."""

    def __init__(self, width: int):
        self._width = width
        self._keys, self._ids, self._sizes, self._digests, self._hashes = [], [], [], [], []

    def add(self, key: int, doc_id: object, size: int, digest: bytes, hashes: np.ndarray) -> None:
        for column, value in zip((self._keys, self._ids, self._sizes, self._digests, self._hashes), (key, doc_id, size, digest, hashes), strict=True):
            column.append(value)

    def full(self) -> bool:
        return len(self._keys) == BLOCK_DOCUMENTS or (len(self._keys) + 1) * self._width > BLOCK_BITS

    def row(self) -> pa.RecordBatch:
        bits = np.zeros((self._width, len(self._keys)), dtype=bool)
        document = np.repeat(np.arange(len(self._keys)), list(map(len, self._hashes)))
        bits[_positions(np.concatenate(self._hashes), self._width), document] = True
        columns = [[self._width], [self._keys], [self._sizes], [self._copies_before()], [np.packbits(bits, axis=1).tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _BLOCK_TYPES.values(), strict=True)], list(_BLOCK_TYPES))

    def _copies_before(self) -> np.ndarray:
        """How many documents of the block have the same text and a smaller id."""
        texts = pa.table({"text": self._digests, "id": self._ids})
        order = pc.sort_indices(texts, [("text", "ascending"), ("id", "ascending")], null_placement="at_start").to_numpy()
        digests = np.array(self._digests)[order]
        place = np.arange(len(order))
        first = np.maximum.accumulate(np.where(np.append(True, digests[1:] != digests[:-1]), place, 0))
        before = np.empty(len(order), np.int64)
        before[order] = place - first
        return before


_BLOCK_TYPES = {
    "width": pa.int64(), "keys": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "copies_before": pa.list_(pa.int64()), "bits": pa.large_binary(),
}


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), "doc_id", F.col("text").cast("binary").alias("text"))


def signature_blocks(docs: DataFrame) -> DataFrame:
    """The sliced signatures of all documents with terms, in blocks of documents of similar size."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, _Block] = {}
        for batch in batches:
            for key, doc_id, text in zip(*batch.columns, strict=True):
                text = text.as_py() or b""
                counts = term_counts(text)
                if not counts:
                    continue
                hashes = np.concatenate([_hashes([t for t, n in counts.items() if n >= level], level) for level in LEVELS])
                width = POSITIONS << (len(hashes) - 1).bit_length()
                block = open_blocks.setdefault(width, _Block(width))
                block.add(key.as_py(), doc_id.as_py(), counts.total(), xxhash.xxh3_128_digest(text), hashes)
                if block.full():
                    yield open_blocks.pop(width).row()
        for block in open_blocks.values():
            yield block.row()

    longs = ArrayType(LongType())
    schema = StructType([
        StructField("width", LongType()), StructField("keys", longs), StructField("sizes", longs),
        StructField("copies_before", longs), StructField("bits", BinaryType()),
    ])
    return _keyed(docs).mapInArrow(index, schema)


def _query_groups(queries: DataFrame) -> Iterator[list[Query]]:
    """Distinct queries with their terms, a bounded number at a time."""
    rows = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator()
    numbered = (Query(i, row.item_id, term_counts(bytes(row.text or b""))) for i, row in enumerate(rows))
    while group := list(islice(numbered, QUERIES_AT_ONCE)):
        yield group


def _holders(docs: DataFrame, terms: list[bytes]) -> dict[bytes, int]:
    """How many documents hold each of ``terms``."""
    place = {term: i for i, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(place[term] for term in term_counts(text.as_py() or b"").keys() & place.keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["term", "holders"])

    counts = _keyed(docs).select("text").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders"))
    return {terms[row.term]: row.holders for row in counts.collect()}


class _Scorer:
    """Scores and bounds for a group of queries over a corpus of known size."""

    def __init__(self, queries: list[Query], n_documents: int, n_terms: int, holders: dict[bytes, int]):
        self._n_documents, self._n_terms = n_documents, n_terms
        self.weights = {
            query.number: {
                term: times * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[term] + 1)))
                for term, times in query.terms.items() if term in holders
            }
            for query in queries
        }
        self._terms = sorted({term for weights in self.weights.values() for term in weights})
        place = {term: i for i, term in enumerate(self._terms)}
        self._by_place = {
            number: (np.array([place[t] for t in weights]), np.array(list(weights.values()), np.float64))
            for number, weights in self.weights.items() if weights
        }

    def _length_part(self, n):
        return 25 + 75 * n * self._n_documents // self._n_terms

    def exact(self, number: int, counts: Counter[bytes]) -> int:
        """The score of a text with these term counts for a query."""
        length_part = 8 * self._length_part(counts.total())
        return sum(w * (10**9 * counts[t] // (1000 * counts[t] + length_part)) for t, w in self.weights[number].items() if t in counts)

    def bounds(self, block: dict) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, what the documents of a block score at most."""
        sizes = np.array(block["sizes"])
        length_part = 8 * self._length_part(sizes)
        slices = np.frombuffer(block["bits"], dtype=np.uint8).reshape(block["width"], -1)
        claimed, gains, below = None, [], 0
        for level, following in zip(LEVELS, (*LEVELS[1:], None), strict=True):
            own = np.bitwise_and.reduce(slices[_positions(_hashes(self._terms, level), block["width"])], axis=0)
            claimed = own if claimed is None else claimed & own
            most = np.minimum(sizes, following - 1) if following else sizes
            reached = 10**9 * most // (1000 * most + length_part)
            gains.append((np.unpackbits(claimed, axis=1, count=len(sizes)), reached - below))
            below = reached
        for number, (places, weights) in self._by_place.items():
            yield number, sum(weights @ present[places] * gain for present, gain in gains)


def _candidates(blocks: DataFrame, scorer: _Scorer, top: int, least: dict[int, int] | None) -> DataFrame:
    """``query`` and ``key`` of documents by their bounds.

    Without ``least``, the ``FIRST_SCORED * top`` highest of each query; with it, all whose bound reaches
    the query's least score.  Copies that ``top`` equal texts with smaller ids precede are left out, since
    those take every place that the copy could.
    """
    wanted = FIRST_SCORED * top

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def rows(number: int, keys: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number)), pa.array(keys), pa.array(bounds)], ["query", "key", "bound"])

        for batch in batches:
            for block in batch.to_pylist():
                keys, able = np.array(block["keys"]), np.array(block["copies_before"]) < top
                for number, bounds in scorer.bounds(block):
                    if least is not None:
                        reached = able & (bounds >= least[number])
                        if reached.any():
                            yield rows(number, keys[reached], bounds[reached])
                        continue
                    possible = able & (bounds > 0)
                    own, own_bounds = keys[possible], bounds[possible]
                    if number in best:
                        own, own_bounds = np.append(own, best[number][0]), np.append(own_bounds, best[number][1])
                    if len(own) > wanted:
                        chosen = np.argpartition(-own_bounds, wanted)[:wanted]
                        own, own_bounds = own[chosen], own_bounds[chosen]
                    best[number] = own, own_bounds
        for number, (keys, bounds) in best.items():
            yield rows(number, keys, bounds)

    found = blocks.mapInArrow(choose, "query long, key long, bound double")
    if least is None:
        by_bound = Window.partitionBy("query").orderBy(F.desc("bound"), "key")
        found = found.withColumn("place", F.row_number().over(by_bound)).filter(F.col("place") <= wanted)
    return found.select("query", "key").distinct()


def _ranked(docs: DataFrame, candidates: DataFrame, scorer: _Scorer, top: int) -> DataFrame:
    """The best of the candidates of each query by exact score: ``query``, ``rank``, ``doc_id`` and ``score``."""
    by_document = candidates.groupBy("key").agg(F.collect_list("query").alias("queries"))
    texts = _keyed(docs).join(by_document, "key").select("doc_id", "text", "queries")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, numbers, scores = [], [], []
            for i, (text, queries) in enumerate(zip(batch["text"], batch["queries"], strict=True)):
                counts = term_counts(text.as_py())
                for number in queries.as_py():
                    owners.append(i)
                    numbers.append(number)
                    scores.append(scorer.exact(number, counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), batch["doc_id"].take(pa.array(owners, pa.int64())), pa.array(scores, pa.int64())], ["query", "doc_id", "score"])

    schema = StructType([StructField("query", LongType()), texts.schema["doc_id"], StructField("score", LongType())])
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    scored = texts.mapInArrow(score, schema).filter("score > 0")
    return scored.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= top).select("query", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has an ``item_id`` and a ``text``.  They pass through the driver a bounded number at a time.
    """
    docs = docs.select("doc_id", "text")
    blocks = stored(signature_blocks(docs), "signatures")
    size = blocks.agg(F.sum(F.size("keys")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    schema = StructType([
        queries.schema["item_id"], StructField("rank", IntegerType()), docs.schema["doc_id"], StructField("score", LongType())])
    results = []
    for group in _query_groups(queries) if size[0] else ():
        holders = _holders(docs, sorted({term for query in group for term in query.terms}))
        scorer = _Scorer(group, *size, holders)
        first = _ranked(docs, _candidates(blocks, scorer, top, None), scorer, top)
        last_places = {row.query: row.score for row in first.filter(F.col("rank") == top).collect()}
        least = {query.number: last_places.get(query.number, 1) for query in group}
        found = _ranked(docs, _candidates(blocks, scorer, top, least), scorer, top)
        names = docs.sparkSession.createDataFrame(
            [(query.number, query.item_id) for query in group], StructType([StructField("query", LongType()), queries.schema["item_id"]]))
        results.append(stored(found.join(names, "query").select(*schema.names), "best-documents"))
    return reduce(DataFrame.union, results) if results else docs.sparkSession.createDataFrame([], schema)
