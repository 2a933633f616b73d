"""Remove passages that occur more than once in a corpus, to the byte.

A window of ``LENGTH`` bytes is repeated if equal bytes start anywhere else, in the same text or another.
Equal windows are found without comparing all pairs or moving all windows:

* Each window elects the anchor among its short grams that has the smallest hash.  Equal windows elect
  equal anchors, and neighbouring windows mostly the same one, so about one row per hundred bytes stands
  for all windows.
* Anchors that occur once rule out all their windows.  If everything covered by an anchor's windows is
  equal in several places, all those windows are repeated.
* Where only part is equal, the covered pieces with a common anchor are compared window by window: their
  windows are put in order of content, and the previous and next entries of equal content give each
  window's earlier and later copies.  An anchor with very many different pieces is compared by counting
  window hashes across tasks, so it never gathers in one.

By default every copy is removed.  With ``keep_first`` a window goes only if an equal one comes earlier in
the order in which the table is read, so the first copy stays.

Defined results: a NULL or empty text has no bytes and loses none; rows repeated with id and text are
copies of each other, and both lose the passage; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from starmart.llm.byte_spans import SpanHasher, mix, text_slices
from starmart.llm.work_tables import document_key, stored

LENGTH = 400
GRAM = 200
#: Different pieces around one anchor from which they are compared across tasks.
MANY_PIECES = 2000
#: Bytes of one text that are searched at a time; a window never spans more than LENGTH of the next.
PART_BYTES = 1 << 22

_PLACE_BITS = np.uint64(23)
_PLACES = np.uint64((1 << 23) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1: width - 1 + count])


def anchors(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """First window and number of windows of each anchor, its hash, and the hash of all that they cover."""
    hasher = SpanHasher(data)
    hashes = hasher.windows(gram)
    # The last of equal grams wins, whatever stands around the window.
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | (_PLACES - np.arange(len(hashes), dtype=np.uint64))
    place = (_PLACES - (_smallest(ranked, length - gram + 1) & _PLACES)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    last = np.concatenate((first[1:], [len(place)])) - 1
    anchor = place[first]
    covered = mix(hasher.spans(first, last + length) + (anchor - first).astype(np.uint64))
    return first, last - first + 1, hashes[anchor], covered


def _anchor_rows(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                found = []
                for number in np.flatnonzero(np.diff(offsets) >= length).tolist():
                    text = data[offsets[number]: offsets[number + 1]]
                    for start in range(0, len(text) - length + 1, PART_BYTES):
                        first, *rest = anchors(text[start: start + PART_BYTES + length - 1], length, gram)
                        found.append((np.full(len(first), row + number), first + start, *rest))
                if found:
                    number, first, windows, anchor, cover = (np.concatenate(part) for part in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["document"].take(pa.array(number)), pa.array(first), pa.array(windows.astype(np.int32)),
                            pa.array(anchor.view(np.int64)), pa.array(cover.view(np.int64)),
                        ],
                        ["document", "start", "windows", "anchor", "cover"],
                    )

    return texts.mapInArrow(rows, "document bigint, start bigint, windows int, anchor bigint, cover bigint")


def copies(window: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows by content and place: has an equal one earlier, has an equal one anywhere else."""
    order = np.lexsort((place, window))
    window, place = window[order], place[order]
    same = (window[1:] == window[:-1]) & (place[1:] != place[:-1])
    earlier, other = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


def _piece_windows(pieces: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in its piece and content hash of all windows of a batch of pieces."""
    hashes = [SpanHasher(np.frombuffer(piece.as_buffer(), np.uint8), seed=9).windows(length) for piece in pieces["piece"]]
    counts = np.array([len(own) for own in hashes])
    row = np.repeat(np.arange(len(hashes)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts), np.concatenate(hashes)


def _compared(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated spans of pieces, all pieces of an anchor being compared in one task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in [*batches, None]:
            if batch is not None:
                table = pa.Table.from_batches([batch])
                kept = table if kept is None else pa.concat_tables([kept, table])
            if kept is None or not kept.num_rows:
                continue
            # The last anchor's pieces may go on in the next batch.
            anchor = kept["anchor"].to_numpy()
            done = len(anchor) if batch is None else int(np.searchsorted(anchor, anchor[-1]))
            whole, kept = kept.slice(0, done).combine_chunks(), kept.slice(done)
            if not done:
                continue
            group = whole.to_batches()[0]
            row, at, window = _piece_windows(group, length)
            earlier, other = copies(window, group["place"].to_numpy()[row])
            hit = np.flatnonzero(earlier if keep_first else other)
            breaks = np.flatnonzero((np.diff(hit) != 1) | (np.diff(row[hit]) != 0)) + 1
            first = hit[np.concatenate(([0], breaks))] if len(hit) else hit
            last = hit[np.concatenate((breaks - 1, [-1]))] if len(hit) else hit
            start = group["start"].to_numpy()[row[first]]
            yield pa.RecordBatch.from_arrays(
                [group["document"].take(pa.array(row[first])), pa.array(start + at[first]), pa.array(start + at[last] + length)],
                ["document", "start", "end"],
            )

    dealt = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(rows, "document bigint, start bigint, end bigint")


def _counted(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated spans of pieces, equal windows being counted across tasks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, at, window = _piece_windows(batch, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window.view(np.int64)), batch["place"].take(pa.array(row)),
                        batch["document"].take(pa.array(row)), pa.array(batch["start"].to_numpy()[row] + at),
                    ],
                    ["window", "place", "document", "start"],
                )

    windows = stored(pieces.mapInArrow(rows, "window bigint, place bigint, document bigint, start bigint"), "windows")
    repeated = stored(
        windows.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last"),
        "repeated-windows",
    )
    hits = windows.join(repeated, "window")
    return (hits.where("place != first") if keep_first else hits).select(
        "document", "start", (F.col("start") + length).alias("end")
    )


def repeated_spans(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = False, many_pieces: int = MANY_PIECES
) -> DataFrame:
    """``document`` (key), ``start`` and ``end`` (in bytes) of spans that make up all repeated windows."""
    texts = docs.select(document_key().alias("document"), F.col("text").cast("binary").alias("text"))
    found = stored(
        _anchor_rows(texts, length, gram).withColumn("place", F.monotonically_increasing_id()), "anchors"
    )
    bounds = [F.min("cover").alias("low"), F.max("cover").alias("high"), F.min("place").alias("first")]
    # Stored counts let adaptive execution split a frequent anchor's rows in the joins with them.
    repeated = stored(
        found.groupBy("anchor").agg(*bounds, F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
        .select("anchor", "first", (F.col("low") == F.col("high")).alias("equal")),
        "repeated-anchors",
    )
    hits = stored(found.join(repeated, "anchor"), "anchor-hits")
    mixed = hits.where(~F.col("equal")).drop("first")
    classes = stored(
        mixed.groupBy("anchor", "cover").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("count")), "covers"
    )
    copied = mixed.join(classes.where(F.col("count") > 1), ["anchor", "cover"])

    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.where("place != first") if keep_first else rows
        return rows.select("document", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))

    # One piece for each class of equal covers is compared with those of the other classes.
    many = classes.groupBy("anchor").count().where(F.col("count") > many_pieces).select("anchor", F.lit(True).alias("many"))
    first = classes.select(F.col("first").alias("place"))
    pieces = stored(
        mixed.join(first, "place").join(many, "anchor", "left").join(texts, "document").select(
            "document", "start", "anchor", "place", F.coalesce("many", F.lit(False)).alias("many"),
            F.substring("text", F.col("start") + 1, F.col("windows") - 1 + length).alias("piece"),
        ),
        "pieces",
    )
    spans = whole(hits.where("equal")).union(whole(copied)).union(_compared(pieces.where("not many"), length, keep_first))
    crowded = pieces.where("many")
    return spans if crowded.isEmpty() else spans.union(_counted(crowded, length, keep_first))


_REMOVED = StructType([
    StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
])


@arrow_udf(_REMOVED)
def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the bytes in its spans, how many those are and in how many runs."""
    kept, removed, runs = [], [], []
    for own, cuts in zip(text, spans, strict=True):
        if not own.is_valid:
            kept.append(None)
            removed.append(0)
            runs.append(0)
            continue
        data = np.frombuffer(own.as_buffer(), dtype=np.uint8)
        steps = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(steps, cuts.values.field("start").to_numpy(), 1)
        np.add.at(steps, cuts.values.field("end").to_numpy(), -1)
        gone = np.cumsum(steps[:-1]) > 0
        kept.append(data[~gone].tobytes())
        removed.append(int(gone.sum()))
        runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed), pa.array(runs)], ["kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``."""
    spans = (
        repeated_spans(docs, length, gram, keep_first).groupBy("document")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    texts = docs.select(
        "doc_id", document_key().alias("document"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    )
    joined = texts.join(spans, "document", "left")
    cut = joined.withColumn("cut", _without(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans")))
    return cut.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("cut.n_removed").alias("n_removed"),
        F.col("cut.n_spans").alias("n_spans"), F.coalesce("cut.kept", "text").alias("kept"),
    )
