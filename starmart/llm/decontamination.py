"""Find documents that hold benchmark questions, also with other numbers, names or units filled in.

Texts are read as templates: every number, unit after a number and name inside a sentence becomes a typed
slot, all other words stay, in lower case and without marks around them.  Five-word windows of templates
are hashed, and those of the documents meet those of the benchmark in a join.  A match counts when the
slots are filled consistently: along one alignment of document and question, equal values in the
question have equal values in the document.  A document holds a question if it has at least 80 % of the
question's windows.

A table of fixed size, one bit per remainder of a benchmark window's hash, travels with the tasks and
keeps nearly all other windows from leaving them, however large the benchmark is.

Defined results: NULL and empty texts hold nothing; questions of fewer than five words are never found; a
question repeated in the benchmark is reported under each of its ids; repeated documents are reported
once per id and text; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_spans import LOWER, SpanHasher, mix, text_slices, word_bounds
from starmart.llm.work_tables import document_key, stored

WINDOW = 5
SIMILARITY = 0.8
#: Words that must be literal for a window to tell anything.
LEAST_LITERALS = 2
#: Bits of the table that screens windows.
SCREEN_BITS = 1 << 23

NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty sixty seventy "
    "eighty ninety hundred thousand million half double twice"
).split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds "
    "ounce ounces ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars euro euros cent cents percent degree degrees mph"
).split()

_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (1, 2, 3))


def _bytes(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_DIGIT = _bytes(b"0123456789")
_NUMERIC = _bytes(b"0123456789.,")
_CAPITAL = _bytes(bytes(range(ord("A"), ord("Z") + 1)))
_MARK = _bytes(bytes(c for c in range(128) if not chr(c).isalnum()))
_STOP = _bytes(b".!?:")


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    start, end, _ = word_bounds(data, np.array([0, len(data)]))
    return SpanHasher(data).spans(start, end)


_NUMBER_HASHES, _UNIT_HASHES = _word_hashes(NUMBER_WORDS), _word_hashes(UNITS)


def template_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All telling template windows of a run of texts.

    Returns the index of each window's text, its place among the text's words, its hash, and the hashes
    of the values in its slots (0 where the word is literal).
    """
    nothing = np.zeros(0, dtype=np.int64)
    start, end, text = word_bounds(data, offsets)
    places = np.arange(len(data))
    plain = ~_MARK[data]
    first = np.minimum.accumulate(np.where(plain, places, len(data))[::-1])[::-1]
    last = np.maximum.accumulate(np.where(plain, places, -1))
    filled = first[start] < end if len(start) else np.zeros(0, dtype=bool)
    raw_end, start, text = end[filled], first[start[filled]], text[filled]
    end = last[raw_end - 1] + 1
    if len(start) < WINDOW:
        return nothing, nothing, nothing.astype(np.uint64), np.zeros((0, WINDOW), dtype=np.uint64)

    def count(table: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(table[data])))
        return sums[b] - sums[a]

    value = SpanHasher(LOWER[data]).spans(start, end)
    number = (_DIGIT[data[start]] & (count(_NUMERIC, start, end) == end - start)) | np.isin(value, _NUMBER_HASHES)
    after_number = np.concatenate(([False], number[:-1]))
    unit = after_number & np.isin(value, _UNIT_HASHES)
    begins = np.ones(len(start), dtype=bool)
    begins[1:] = (text[1:] != text[:-1]) | _STOP[data[raw_end[:-1] - 1]] | (count(_bytes(b"\n"), raw_end[:-1], start[1:]) > 0)
    name = ~begins & _CAPITAL[data[start]] & (end - start > 1) & (count(_CAPITAL, start, end) == 1)
    code = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value)
    slot = number | unit | name

    total = len(start) - WINDOW + 1
    windows = np.zeros(total, dtype=np.uint64)
    slots = np.zeros(total, dtype=np.int64)
    for step in range(WINDOW):
        windows = mix(windows + code[step: step + total])
        slots += slot[step: step + total]
    telling = np.flatnonzero((text[:total] == text[WINDOW - 1:]) & (slots <= WINDOW - LEAST_LITERALS))
    values = np.where(slot, value, np.uint64(0))
    filled_slots = np.stack([values[telling + step] for step in range(WINDOW)], axis=1)
    before = np.searchsorted(text, np.arange(len(offsets) - 1))
    return text[telling], telling - before[text[telling]], windows[telling], filled_slots


def window_rows(texts: DataFrame, key: str, screen: np.ndarray | None = None) -> DataFrame:
    """One row per template window of ``texts.text``: its ``key``, ``place``, ``window`` and ``slots``.

    ``screen`` has a bit for every remainder of a hash that is wanted.
    """
    packed = None if screen is None else texts.sparkSession.sparkContext.broadcast(np.packbits(screen))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if packed is None else np.unpackbits(packed.value).astype(bool)
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                text, place, window, slots = template_windows(data, offsets)
                if wanted is not None:
                    hit = wanted[window % np.uint64(SCREEN_BITS)]
                    text, place, window, slots = text[hit], place[hit], window[hit], slots[hit]
                ends = pa.array(np.arange(len(slots) + 1) * WINDOW, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[key].take(pa.array(first + text)), pa.array(place.astype(np.int64)),
                        pa.array(window.view(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(slots.ravel().view(np.int64))),
                    ],
                    [key, "place", "window", "slots"],
                )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(rows, f"{key} {kind}, place bigint, window bigint, slots array<bigint>")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``document`` (key), ``doc_id``, ``item_id`` and ``share`` of its windows, for every question found."""
    questions = stored(window_rows(benchmark, "item_id"), "benchmark-windows")
    remainders = questions.select(F.pmod(F.expr(f"window & {SCREEN_BITS - 1}"), F.lit(SCREEN_BITS)).cast("int")).distinct()
    screen = np.zeros(SCREEN_BITS, dtype=bool)
    screen[remainders.toArrow().column(0).to_numpy()] = True

    keyed = docs.select("doc_id", "text", document_key().alias("document"))
    found = window_rows(keyed, "document", screen)
    sizes = questions.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    wanted = questions.select("item_id", "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda pair: pair["item_slots"] != 0)
    aligned = (
        found.join(wanted, "window")
        .groupBy("document", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    )
    values = F.array_distinct(F.transform("pairs", lambda pair: pair["item_slots"]))
    shares = (
        aligned.where(F.size(values) == F.size("pairs"))
        .groupBy("document", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"))
        .join(sizes, "item_id")
        .select("document", "item_id", (F.col("matched") / F.col("windows")).alias("share"))
        .where(F.col("share") >= SIMILARITY)
    )
    return shares.join(keyed.select("document", "doc_id").distinct(), "document").select("document", "doc_id", "item_id", "share")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question."""
    found = contaminated(docs, benchmark).select(F.col("document").alias("_document")).distinct()
    return docs.withColumn("_key", document_key()).join(found, F.col("_key") == F.col("_document"), "left_anti").drop("_key")
