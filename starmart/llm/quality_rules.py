"""Quality rules judged per document and corroborated by the document's host.

Every text is measured once.  Two rules reject a document on its own measures: too few words, and too
many words in repeated three-word windows.  Three softer rules only raise suspicion: symbols, repeated
lines and unusually long or short words.  Their failures are summed by host, each host's failure rate is
shrunk towards a beta prior fitted to all hosts, and the host's verdict is joined back: on a host whose
shrunk rate for a rule is high, failing that rule is enough to reject a document.  A document that
fails no rule is kept on every host, and a host with few documents is not condemned by chance.

Defined results: a NULL or empty text has no words and is rejected; rows with a NULL host form one host;
repeated rows are judged alike and all returned; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.byte_spans import SpanHasher, mix, text_slices, word_bounds
from starmart.llm.work_tables import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SOFT_RULES = ("symbols", "repeated_lines", "word_length")
#: A host's shrunk failure rate from which its documents lose the benefit of the doubt.
HOST_LIMIT = 0.05

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _seen_before(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (group, value) pairs in order: equal to an earlier pair, and equal to any other pair."""
    order = np.lexsort((value, group))
    same = (group[order][1:] == group[order][:-1]) & (value[order][1:] == value[order][:-1])
    earlier = np.zeros(len(group), dtype=bool)
    other = np.zeros(len(group), dtype=bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The five measures of each text in a run of texts, one row per measure."""
    count = len(offsets) - 1
    result = np.zeros((len(MEASURES), count), dtype=np.int64)
    start, end, text = word_bounds(data, offsets)
    if not len(start):
        return result
    hasher = SpanHasher(data)

    def per_text(where: np.ndarray) -> np.ndarray:
        return np.bincount(where, minlength=count)

    result[0] = per_text(text)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    result[1] = np.bincount(text, weights=points[end] - points[start], minlength=count)
    result[2] = per_text(np.searchsorted(offsets, np.flatnonzero(_SYMBOL[data]), side="right") - 1)

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    line = np.unique(np.searchsorted(breaks, start, side="right") - 1)
    line_start, line_end = breaks[line], breaks[line + 1]
    line_end = line_end - (data[line_end - 1] == 0x0A)
    line_text = np.searchsorted(offsets, line_start, side="right") - 1
    earlier, _ = _seen_before(line_text, hasher.contents(line_start, line_end))
    result[3] = per_text(line_text[earlier])

    if len(start) >= 3:
        word = hasher.contents(start, end)
        three = mix(mix(word[:-2]) + word[1:-1]) + word[2:]
        whole = np.flatnonzero(text[:-2] == text[2:])
        _, other = _seen_before(text[whole], three[whole])
        first = whole[other]
        covered = np.zeros(len(start), dtype=bool)
        for step in range(3):
            covered[first + step] = True
        result[4] = per_text(text[covered])
    return result


@arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(text: pa.Array) -> pa.Array:
    parts = [measure_texts(data, offsets) for _, data, offsets in text_slices(text)]
    values = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), dtype=np.int64)
    return pa.StructArray.from_arrays([pa.array(row) for row in values], list(MEASURES))


def with_measures(docs: DataFrame, prefix: str = "") -> DataFrame:
    """``docs`` with the measures of its ``text`` as further columns, each named after ``prefix``."""
    packed = docs.withColumn("_measures", _measures("text"))
    return packed.withColumns({prefix + m: F.col(f"_measures.{m}") for m in MEASURES}).drop("_measures")


def _rules(prefix: str) -> dict:
    """Failure conditions of the soft rules."""
    value = {m: F.col(prefix + m) for m in MEASURES}
    words = F.greatest(value["n_words"], F.lit(1))
    return {
        "symbols": value["n_symbols"] * 10 > words,
        "repeated_lines": value["n_dup_lines"] * 20 > words,
        "word_length": (value["word_chars"] < words * 2) | (value["word_chars"] > words * 15),
    }


def host_rates(measured: DataFrame, host: str, prefix: str = "") -> DataFrame:
    """Per host and soft rule, the failure rate shrunk towards a beta prior fitted to all hosts.

    The prior's mean is the overall rate and its weight follows from how much the hosts' rates spread
    (method of moments), between 1 and 1000 documents.
    """
    rules = _rules(prefix)
    hosts = measured.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("_docs"),
        *[F.sum(failed.cast("long")).alias(f"_{name}") for name, failed in rules.items()],
    )
    prior = []
    for name in rules:
        rate = F.col(f"_{name}") / F.col("_docs")
        mean = F.sum(f"_{name}") / F.sum("_docs")
        spread = F.var_pop(rate)
        weight = F.coalesce(F.try_divide(mean * (1 - mean), spread) - 1, F.lit(1000.0))
        prior += [mean.alias(f"_{name}_mean"), F.least(F.greatest(weight, F.lit(1.0)), F.lit(1000.0)).alias(f"_{name}_weight")]
    shrunk = {
        f"_{name}_rate": (F.col(f"_{name}") + F.col(f"_{name}_mean") * F.col(f"_{name}_weight"))
        / (F.col("_docs") + F.col(f"_{name}_weight"))
        for name in rules
    }
    return hosts.join(F.broadcast(hosts.agg(*prior))).withColumns(shrunk).select("_host", *shrunk)


def judge(measured: DataFrame, host: str, prefix: str = "") -> DataFrame:
    """Add ``base_failed`` and ``kept`` (each after ``prefix``) to documents that carry their measures.

    ``measured`` is read twice, so pass a stored table.
    """
    # Stored, its size is known, so it is broadcast only if small and documents stay where they are.
    rates = stored(host_rates(measured, host, prefix), "host-rates")
    words, repeated = F.col(prefix + "n_words"), F.col(prefix + "n_repeat_words")
    base_failed = (words < MIN_WORDS) | (repeated * 100 > words * MAX_REPEAT_PERCENT)
    suspicious = reduce(
        lambda a, b: a | b,
        [failed & (F.col(f"_{name}_rate") > HOST_LIMIT) for name, failed in _rules(prefix).items()],
    )
    joined = measured.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left")
    return joined.withColumns(
        {prefix + "base_failed": base_failed, prefix + "kept": ~(base_failed | suspicious)}
    ).drop(*rates.columns)


def document_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: its id, its measures, ``base_failed`` and ``kept``."""
    slim = docs.select("doc_id", F.col(host).alias("_source"), "text")
    measured = stored(with_measures(slim).drop("text"), "quality-measures")
    return judge(measured, "_source").select("doc_id", *MEASURES, "base_failed", "kept")


def kept_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns only."""
    prefix = "_quality_"
    measured = stored(with_measures(docs, prefix), "quality-documents")
    return judge(measured, host, prefix).where(F.col(prefix + "kept")).select(*docs.columns)
