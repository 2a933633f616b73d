"""Train an n-gram language model on a corpus and score every text with it.

Tokens are words with A-Z in lower case, and one end after each text.  The probability of a token after its
context is ``(count + PRIOR * shorter) / (context count + PRIOR)``, where ``shorter`` is its probability after
the context without the first word.  No n-gram of the training texts is left out, however rare it is.

No machine holds the model.  Texts are packed into chunks, and every chunk sends its distinct n-grams, as
hashes, to the shards that they belong to.  A shard adds up the counts of its n-grams, keeps those seen in
training as one Elias-Fano sequence and answers each chunk with the totals.  As the smoothing needs nothing but
counts, one exchange is enough.  An n-gram's shard depends on all of its words, so a frequent context is spread
over the shards and costs each chunk one entry per different n-gram.

Hashes are as long as the corpus demands: an n-gram that was never seen is taken for a seen one less than once
in 250,000 times (more often beyond four trillion tokens, where hashes stop growing).

Defined results: a NULL or empty text is one end token; repeated rows count and are scored as often as
they occur; with no training texts every score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_spans import LOWER, SpanHasher, mix, text_slices, word_bounds
from starmart.llm.work_tables import stored

ORDER = 3
#: How many observations of a context the shorter context's probabilities are worth.
PRIOR = 64.0
#: Stands for the end of a text among word hashes.
END = np.uint64(0)
#: Entries of a sequence that are decoded at a time.
PIECE = 1 << 16
#: Texts are packed into chunks of about this size.
CHUNK_BYTES = 1 << 21
#: Tokens of the corpus for each shard.
SHARD_TOKENS = 1 << 18
#: Spark's setting to drop the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The lowest bits of an n-gram's key hold its length less one.
LENGTH_BITS = 3
#: Bits that a key has beyond those that number the corpus' tokens, its length included.
SPARE_BITS = 18 + LENGTH_BITS
#: Bits of a key at least and at most.
KEY_BITS = (48, 63)


class EliasFano:
    """An increasing sequence: low bits as they are, high bits as gaps in a bit string."""

    def __init__(self, values: np.ndarray):
        spread = int(values[-1]) // len(values) if len(values) else 0
        self._shift = 8 * min(7, max(1, -(-spread.bit_length() // 8)))
        kind = next(kind for kind in (np.uint8, np.uint16, np.uint32, np.uint64) if self._shift <= 8 * np.dtype(kind).itemsize)
        self._low = (values & ((1 << self._shift) - 1)).astype(kind)
        places = (values >> self._shift) + np.arange(len(values))
        bits = np.zeros(int(places[-1]) + 1 if len(values) else 0, dtype=bool)
        bits[places] = True
        self._high = np.packbits(bits)
        self._starts = np.append(places[::PIECE], len(bits))

    def _piece(self, number: int) -> np.ndarray:
        start, end = int(self._starts[number]), int(self._starts[number + 1])
        first = start // 8
        bits = np.unpackbits(self._high[first: end // 8 + 1])
        places = np.flatnonzero(bits[start - 8 * first: end - 8 * first]) + start
        low = self._low[number * PIECE: number * PIECE + len(places)]
        high = places - np.arange(number * PIECE, number * PIECE + len(places))
        return (high << self._shift) | low.astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, or -1."""
        distinct, back = np.unique(wanted, return_inverse=True)
        place = np.full(len(distinct), -1, dtype=np.int64)
        begin = 0
        for number in range(len(self._starts) - 1):
            if begin == len(distinct):
                break
            values = self._piece(number)
            end = int(np.searchsorted(distinct, values[-1], side="right"))
            successor = np.searchsorted(values, distinct[begin:end])
            hit = values[successor] == distinct[begin:end]
            place[begin:end][hit] = number * PIECE + successor[hit]
            begin = end
        return place[back]


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a run of texts, and how many each text has."""
    start, end, text = word_bounds(data, offsets)
    count = len(offsets) - 1
    stream = np.full(len(start) + count, END, dtype=np.uint64)
    stream[np.arange(len(start)) + text] = SpanHasher(LOWER[data]).contents(start, end) | np.uint64(1)
    return stream, np.bincount(text, minlength=count) + 1


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """Integers with all lowest bytes first, then the next ones: high bytes are alike or in order and compress well."""
    return values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _from_planes(data: bytes, width: int = 8) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(f"<i{width}").ravel()


def _chunks(texts: DataFrame) -> DataFrame:
    """Runs of texts as the words that they have and each token's number among those."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], CHUNK_BYTES):
                # Hashing is fastest on slices that fit a processor's cache.
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                stream, lengths = map(np.concatenate, zip(*(token_stream(*part[1:]) for part in text_slices(texts)), strict=True))
                words, numbers = np.unique(stream, return_inverse=True)
                own = batch.slice(first, len(lengths))
                held_out = own["held_out"].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pylist([{
                    "chunk": uuid.uuid4().int >> 65, "tokens": len(stream), "trained": int(lengths[~held_out].sum()),
                    "doc_ids": own["doc_id"].to_pylist(), "held_out": held_out.tolist(), "lengths": lengths.tolist(),
                    "words": words.tobytes(), "numbers": _planes(numbers, 4),
                }], schema)

    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = (
        f"chunk bigint, tokens bigint, trained bigint, doc_ids array<{kind}>, held_out array<boolean>, lengths array<bigint>, "
        "words binary, numbers binary"
    )
    doc_id = texts.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    schema = pa.schema([
        ("chunk", pa.int64()), ("tokens", pa.int64()), ("trained", pa.int64()), ("doc_ids", pa.list_(doc_id)),
        ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("numbers", pa.binary()),
    ])
    return texts.mapInArrow(rows, columns)


class Grams(NamedTuple):
    """The distinct n-grams of a chunk."""

    #: In order; ``counts`` is how often each occurs in training texts of the chunk.
    keys: np.ndarray
    counts: np.ndarray
    #: The place among ``keys`` of each one's context, or -1 for words.
    contexts: np.ndarray
    #: For each length, the place among ``keys`` of the n-gram that ends at each token, or -1 before a text's start.
    places: list[np.ndarray]


def _grams(row: dict, order: int, bits: int) -> Grams:
    stream = np.frombuffer(row["words"], np.uint64)[_from_planes(row["numbers"], 4)]
    lengths = np.array(row["lengths"])
    trained = np.repeat(~np.array(row["held_out"], dtype=bool), lengths)
    starts = np.cumsum(lengths) - lengths
    there, hashes = [np.arange(len(stream))], [mix(stream)]
    whole = hashes[0]
    for length in range(2, order + 1):
        before = np.concatenate((mix(np.array([END])) if length == 2 else whole[:1], whole[:-1]))
        whole = mix(before * np.uint64(0x9E3779B97F4A7C15) + stream + np.uint64(length))
        if length > 2:
            valid = np.ones(len(stream), dtype=bool)
            for skipped in range(length - 2):
                valid[np.minimum(starts + skipped, starts + lengths - 1)] = False
            there.append(np.flatnonzero(valid))
        else:
            there.append(there[0])
        hashes.append(whole[there[-1]])
    keys = np.concatenate([(h >> np.uint64(64 + LENGTH_BITS - bits) << np.uint64(LENGTH_BITS)) | np.uint64(n) for n, h in enumerate(hashes)])
    keys, back = np.unique(keys.view(np.int64), return_inverse=True)
    places, contexts, begin = [], np.full(len(keys), -1), 0
    counts = np.zeros(len(keys), dtype=np.int64)
    for n, at in enumerate(there):
        place = np.full(len(stream), -1)
        place[at] = back[begin: begin + len(at)]
        counts += np.bincount(place[at][trained[at]], minlength=len(keys))
        if n:
            # The first word of a text follows an end, as the last token of every text is one.
            before = np.concatenate((places[-1][-1:], places[-1][:-1]))
            contexts[place[at]] = before[at]
        places.append(place)
        begin += len(at)
    return Grams(keys, counts, contexts, places)


def _messages(chunk: int, grams: Grams, shards: int, bits: int) -> pa.Table:
    """Keys, as the gaps between them, and their counts by shard; a shard is a range of keys."""
    edges = np.array([(i << bits - LENGTH_BITS) // shards << LENGTH_BITS for i in range(shards)], dtype=np.int64)
    bounds = np.append(np.searchsorted(grams.keys, edges), len(grams.keys))
    sent = np.flatnonzero(np.diff(bounds))
    gaps = np.diff(grams.keys, prepend=0)
    gaps[bounds[sent]] = grams.keys[bounds[sent]] - edges[sent]
    spans = [slice(bounds[i], bounds[i + 1]) for i in sent]
    return pa.table({
        "chunk": pa.array([chunk] * len(spans), pa.int64()), "shard": pa.array(sent, pa.int32()),
        "keys": pa.array([_planes(gaps[span]) for span in spans], pa.binary()),
        "counts": pa.array([_planes(grams.counts[span], 4) for span in spans], pa.binary()),
    })


MESSAGE = "chunk bigint, shard int, keys binary, counts binary"
ANSWER = "chunk bigint, shard int, totals binary, words bigint"


def _answered(messages: DataFrame) -> DataFrame:
    """For each message the totals of its keys; and the number of different words in the shard."""
    def answer(table: pa.Table) -> pa.Table:
        # Keys count from the shard's first one.
        parts = [np.cumsum(_from_planes(gaps)) for gaps in table["keys"].to_pylist()]
        keys = np.concatenate(parts)
        counts = np.concatenate([_from_planes(part, 4) for part in table["counts"].to_pylist()])
        seen = np.flatnonzero(counts)
        known, back = np.unique(keys[seen], return_inverse=True)
        totals = np.append(np.bincount(back, counts[seen], len(known)).astype(np.int64), 0)
        result = totals[EliasFano(known).find(keys)]
        words = int(((known & ((1 << LENGTH_BITS) - 1)) == 0).sum())
        cuts = np.cumsum([len(part) for part in parts])[:-1]
        return pa.table({
            "chunk": table["chunk"], "shard": table["shard"],
            "totals": pa.array([_planes(part) for part in np.split(result, cuts)], pa.binary()),
            "words": pa.array([words] + [0] * (len(parts) - 1), pa.int64()),
        })

    return messages.groupBy("shard").applyInArrow(answer, ANSWER)


def _stored_alone(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored, without the shuffle files that led to it: they are several times its size."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return stored(df, label, "zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def _totals(answers: pa.Table) -> np.ndarray:
    """A chunk's answers in the order of its keys."""
    return np.concatenate([_from_planes(part) for part in answers.sort_by("shard")["totals"].to_pylist()])


def text_scores(docs: DataFrame, held_out: Column, order: int = ORDER, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Score all ``docs`` with a model of those that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (of single words) and ``score`` (of the whole model).
    """
    split = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = stored(_chunks(split), "token-chunks", "zstd")
    tokens, trained = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    shards = max(1, -(-tokens // shard_tokens))
    least, most = KEY_BITS
    bits = min(most, max(least, tokens.bit_length() + SPARE_BITS))

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield from _messages(row["chunk"], _grams(row, order, bits), shards, bits).to_batches()

    counted = _stored_alone(_answered(chunks.mapInArrow(ask_counts, MESSAGE)), "ngram-counts")
    distinct = counted.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        grams = _grams(row, order, bits)
        count = _totals(answers)
        word = grams.places[0]
        base = (count[word] + 1) / (trained + distinct + 1)
        whole = base.copy()
        for place in grams.places[1:]:
            at = np.flatnonzero(place >= 0)
            own = place[at]
            whole[at] = (count[own] + PRIOR * whole[at]) / (count[grams.contexts[own]] + PRIOR)
        lengths = np.array(row["lengths"])
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": chunk["doc_ids"].combine_chunks().flatten(), "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": lengths, "n_known": np.add.reduceat((count[word] > 0).astype(np.int64), starts),
            "train_tokens": pa.array([trained] * len(lengths), pa.int64()),
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(whole), starts),
        })

    kind = split.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(score, columns)
