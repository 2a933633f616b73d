"""Group near-duplicate texts whose SimHash fingerprints differ in few bits.

Every text gets a 64-bit fingerprint from its word shingles.  Distinct fingerprints that may be close meet
in a bucket: the bits are dealt into blocks, two fingerprints with at most ``max_bits`` differing bits
agree on some choice of whole blocks, and each choice is a bucket key.  A bucket with very many
fingerprints is split on further bits in the same exact way.  Inside a bucket, the distances of every
fingerprint to a set of reference fingerprints (pivots) are tabled first: by the triangle inequality two
fingerprints are at least as far apart as their largest difference in that table, so most pairs are
discarded by it and only the survivors are compared.  A bucket returns a spanning set of links, never all
pairs, and groups are found by passing the smallest label along links.

Copies share a fingerprint, so thousands of copies are one fingerprint in all of this.

Defined results: a NULL text, or one without words, has fingerprint 0 and is grouped like any other; fewer
words than a shingle form one shingle; repeated rows are all returned, in one group; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from starmart.llm.work_tables import document_key, stored

SEED = 42
#: Fingerprints in one bucket beyond which it is split on further bits.
LARGE_BUCKET = 4096
#: Texts whose shingle bits are summed at a time.
TEXTS_AT_ONCE = 32
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 16, dtype=np.uint64)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words of a text with A-Z in lower case."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-size]))
    return [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist(), strict=True)]


def fingerprints(texts: list[bytes | None], size: int) -> np.ndarray:
    """The SimHash of each text: a bit is set if it is in over half of the shingle hashes."""
    result = np.zeros(len(texts), dtype=np.uint64)
    hashes = [shingle_hashes(text or b"", size) for text in texts]
    counts = np.array([len(own) for own in hashes], dtype=np.int64)
    filled = np.flatnonzero(counts)
    if len(filled):
        values = np.array([value for own in hashes for value in own], dtype=">u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(counts) - counts)[filled]
        sums = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        result[filled] = np.packbits(sums * 2 > counts[filled, None], axis=1).view(">u8").ravel()
    return result


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed number."""

    @arrow_udf(LongType())
    def fingerprint(text: pa.Array) -> pa.Array:
        parts = [np.zeros(0, dtype=np.uint64)]
        for first in range(0, len(text), TEXTS_AT_ONCE):
            parts.append(fingerprints(text.slice(first, TEXTS_AT_ONCE).to_pylist(), shingle_words))
        return pa.array(np.concatenate(parts).view(np.int64))

    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("binary")))


def _deal(bits: list[int], blocks: int) -> list[int]:
    """Masks of ``bits`` dealt into ``blocks`` runs."""
    return [sum(1 << bit for bit in run.tolist()) for run in np.array_split(bits, blocks) if len(run)]


def bucket_masks(mask: int, max_bits: int) -> list[int]:
    """Masks, each wider than ``mask``, one of which two close fingerprints that agree on ``mask`` agree on."""
    if not mask:
        blocks = _deal(list(range(64)), max_bits + 2)
        return [a | b for a, b in combinations(blocks, 2)]
    left = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | block for block in _deal(left, max_bits + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(mask: np.ndarray, key: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket that are close, directly or through others.

    Rows are sorted by mask and key.  Returns fingerprints and the one each is linked to.
    """
    count = len(value)
    label = np.arange(count)
    table = np.bitwise_count(value[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(count)
    step = 0
    while len(left):
        step += 1
        left = left[left + step < count]
        right = left + step
        together = (mask[left] == mask[right]) & (key[left] == key[right])
        left, right = left[together], right[together]
        a, b = left, right
        for pivot in range(table.shape[1]):
            near = np.abs(table[a, pivot] - table[b, pivot]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(value[a] ^ value[b]) <= max_bits
        a, b = a[near], b[near]
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(label, high[apart], low[apart])
            while not np.array_equal(label, label[label]):
                label = label[label]
    linked = np.flatnonzero(label != np.arange(count))
    return value[linked], value[label[linked]]


def fingerprint_links(distinct: DataFrame, max_bits: int, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that are close, enough to connect each group."""
    spark = distinct.sparkSession
    level = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, parts = [0], []
    while masks:
        pairs = [(_signed(mask), _signed(wider)) for mask in masks for wider in bucket_masks(mask, max_bits)]
        wider = spark.createDataFrame(pairs, "mask bigint, wider bigint")
        rows = level.join(F.broadcast(wider), "mask").select(
            "fingerprint", F.col("wider").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("wider")).alias("key")
        )
        large = stored(rows.groupBy("mask", "key").count().where(F.col("count") > large_bucket).select("mask", "key"), "large-buckets")
        masks = [row.mask % (1 << 64) for row in large.select("mask").distinct().collect()]
        masks = [mask for mask in masks if mask != (1 << 64) - 1]
        parts.append(rows.join(large, ["mask", "key"], "left_anti") if masks else rows)
        level = rows.join(large, ["mask", "key"], "left_semi")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=np.uint64)] * 3
        for batch in [*batches, None]:
            if batch is not None:
                new = [batch[name].to_numpy().view(np.uint64) for name in ("mask", "key", "fingerprint")]
                kept = [np.concatenate(both) for both in zip(kept, new, strict=True)]
            size = len(kept[0])
            if not size:
                continue
            # The last bucket may go on in the next batch.
            last = (kept[0] == kept[0][-1]) & (kept[1] == kept[1][-1])
            done = size if batch is None else size - int(last.sum())
            a, b = close_links(*[column[:done] for column in kept], max_bits)
            kept = [column[done:] for column in kept]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    dealt = rows.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return dealt.mapInArrow(links, "a bigint, b bigint").distinct()


def link_groups(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``root``, for every node that has a link.

    Each round takes the smallest root among a node's neighbours, then that root's own root, so long
    chains shorten by half; it ends when nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = (
            both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        )
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("was"), F.least("root", "near").alias("root")
        )
        lower = stored(lower, "roots")
        above = lower.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        after = stored(
            lower.join(above, F.col("root") == F.col("_node"), "left")
            .select("node", "was", F.least("root", F.coalesce("_root", "root")).alias("root")),
            "roots",
        )
        roots = after.select("node", "root")
        if after.where("was != root").isEmpty():
            return roots


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``document`` (its key), ``fingerprint``, ``component_id``, ``keeper``.

    ``component_id`` is the smallest id in the document's group and ``keeper`` the key of the document
    that has it.
    """
    marked = stored(
        with_fingerprint(docs.select("doc_id", "text", document_key().alias("document")), shingle_words).drop("text"),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document"))
    distinct = stored(marked.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    roots = link_groups(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    linked = rooted.join(roots.select("root").distinct(), "root", "left_semi")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    groups = rooted.join(smallest, "root", "left").select(
        F.col("fingerprint").alias("_fingerprint"), F.coalesce("smallest", "first").alias("first")
    )
    return marked.join(groups, F.col("fingerprint") == F.col("_fingerprint")).select(
        "doc_id", "document", "fingerprint",
        F.col("first.doc_id").alias("component_id"), F.col("first.document").alias("keeper"),
    )


def deduplicated(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; columns as in ``docs``."""
    keepers = near_duplicate_groups(docs, shingle_words, max_bits).select(F.col("keeper").alias("_keeper")).distinct()
    keyed = docs.withColumn("_key", document_key())
    return keyed.join(keepers, F.col("_key") == F.col("_keeper"), "left_semi").dropDuplicates(["_key"]).drop("_key")
