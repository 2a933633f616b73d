"""Products whose buyers overlap most, for recommendations.

Shared buyers are counted per pair of products from each customer's list of products.  Pairs are added up
inside the tasks, so customers with the same habits cost one row together.  The few customers who buy the
most would pair nearly all products with each other; they are kept as bits of a signature instead.
Products that share only such customers can be told apart by signature and number of buyers alone: among
those with one signature, the ones with the fewest buyers overlap most with any product.

Pairs are exchanged once.  They carry the traits of both products, which are the number of buyers and, in
the lowest bits, the signature; so their overlap is known where they are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import fresh_folder
from starmart.sources.sinks import write_overwrite

#: Customers with the most products, who are kept as bits.
HEAVY_BUYERS = 4
#: Pairs that a task holds before it adds them up.
PAIRS_AT_ONCE = 1 << 22
#: Scored pairs among which a task looks for each product's best at a time.
SCORED_AT_ONCE = 1 << 20
#: Of pairs in order.  What neighbours have in common comes first, so that they compress well.
_PAIR_COLUMNS = ["product_id", "traits", "light", "companion_id", "companion_traits"]


def bought_together(fact: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` companions of each product by overlap: shared buyers over buyers of at least one of both.

    Sales without a customer or product do not count, and a customer counts once however often they buy.
    Equal overlaps rank by ``companion_id``.
    """
    sold = fact.filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
    buyers = _stored(sold.select("customer_id", "product_id").distinct(), "buyers")
    most = buyers.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(HEAVY_BUYERS)
    heavy = [row.customer_id for row in most.collect()]
    bit = F.coalesce(*[F.when(F.col("customer_id") == customer, F.lit(1 << i)) for i, customer in enumerate(heavy)], F.lit(0))
    traits = (F.count(F.lit(1)) * (1 << HEAVY_BUYERS) + F.bit_or(bit)).alias("traits")
    products = _stored(buyers.groupBy("product_id").agg(traits), "product-traits")

    light = _pair_counts(buyers.filter(~F.col("customer_id").isin(heavy)).join(products, "product_id"))
    ways = [("product_id", "companion_id", "traits", "companion_traits"), ("companion_id", "product_id", "companion_traits", "traits")]
    both_ways = light.select(F.inline(F.array(*[
        F.struct(*[F.col(c).alias(name) for c, name in zip(way, ways[0], strict=True)], "light") for way in ways])))
    # A pair can also come from the heavy buyers, then without its other shared buyers: the higher entry counts.
    best = _best_entries(_scored(both_ways.union(_heavy_companions(products, top))), 2 * top)
    pairs = best.groupBy("product_id", "companion_id").agg(F.max("shared_buyers").alias("shared_buyers"), F.max("overlap").alias("overlap"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("overlap"), "companion_id"))
    ranked = pairs.withColumn("companion_rank", rank).filter(F.col("companion_rank") <= top)
    return ranked.select("product_id", "companion_rank", "companion_id", "shared_buyers", "overlap")


def _stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written once for its several uses, so that Spark knows its size when it plans joins."""
    path = fresh_folder(table.sparkSession, label)
    write_overwrite(table, path)
    return table.sparkSession.read.parquet(path)


def _scored(pairs: DataFrame) -> DataFrame:
    """Shared buyers and overlap of pairs, from their ``light`` shared buyers and both products' traits."""
    both = F.col("traits").bitwiseAND(F.col("companion_traits")).bitwiseAND(F.lit((1 << HEAVY_BUYERS) - 1))
    either = F.shiftright("traits", HEAVY_BUYERS) + F.shiftright("companion_traits", HEAVY_BUYERS) - F.col("shared_buyers")
    shared = pairs.withColumn("shared_buyers", F.col("light") + F.bit_count(both))
    return shared.select("product_id", "companion_id", "shared_buyers", (F.col("shared_buyers") / either).alias("overlap"))


def _best_entries(scored: DataFrame, top: int) -> DataFrame:
    """Leave out entries for which the same task has ``top`` better ones of the same product."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            if held >= SCORED_AT_ONCE:
                kept = _first_of_each(waiting, top)
                waiting, held = [kept], len(kept)
                if held > SCORED_AT_ONCE // 2:
                    yield kept
                    waiting, held = [], 0
        if waiting:
            yield _first_of_each(waiting, top)

    return scored.mapInArrow(best, scored.schema)


def _first_of_each(batches: list[pa.RecordBatch], top: int) -> pa.RecordBatch:
    entries = pa.concat_batches(batches)
    product, companion, overlap = (entries[name].to_numpy() for name in ("product_id", "companion_id", "overlap"))
    order = np.lexsort((companion, -overlap, product))
    product = product[order]
    place = np.arange(len(order)) - np.searchsorted(product, product)
    return entries.take(pa.array(order[place < top]))


def _heavy_companions(products: DataFrame, top: int) -> DataFrame:
    """For each product, those with the fewest buyers of every signature that shares a heavy buyer with it."""
    bits = F.explode(F.array(*[F.lit(1 << i) for i in range(HEAVY_BUYERS)]))
    signature = F.col("traits").bitwiseAND(F.lit((1 << HEAVY_BUYERS) - 1))
    signed = products.withColumn("heavy", signature).filter("heavy > 0")
    by_size = Window.partitionBy("heavy").orderBy("traits", "product_id")
    fewest = signed.withColumn("place", F.row_number().over(by_size)).filter(F.col("place") <= top + 1)
    offered = fewest.select(F.col("product_id").alias("companion_id"), F.col("traits").alias("companion_traits"), "heavy")
    marked, by_bit = (each.withColumn("bit", bits).filter(F.col("heavy").bitwiseAND(F.col("bit")) > 0).drop("heavy") for each in (signed, offered))
    sharing = marked.join(by_bit, "bit").filter("product_id <> companion_id")
    return sharing.select("product_id", "companion_id", "traits", "companion_traits", F.lit(0).cast("long").alias("light")).distinct()


def _pair_counts(buyers: DataFrame) -> DataFrame:
    """How many customers bought both products of a pair, each pair once, with the traits of both."""
    lists = buyers.groupBy("customer_id").agg(F.collect_list(F.struct("product_id", "traits")).alias("products")).select("products")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["products"]
            product, traits = (each.to_numpy(zero_copy_only=False) for each in column.flatten().flatten())
            names, first, place = np.unique(product, return_index=True, return_inverse=True)
            # By number of buyers: a pair belongs to its rarer product, so none has very many pairs.
            order = np.lexsort((names, traits[first]))
            names, first, place = names[order], first[order], np.argsort(order)[place]
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
            waiting, held = [], 0
            for own in np.split(place, ends[:-1]):
                own = np.sort(own)
                for i in range(len(own) - 1):
                    waiting.append(own[i] * len(names) + own[i + 1:])
                    held += len(own) - 1 - i
                    if held >= PAIRS_AT_ONCE:
                        yield _added_up(waiting, names, traits[first])
                        waiting, held = [], 0
            if waiting:
                yield _added_up(waiting, names, traits[first])

    counts = lists.mapInArrow(count, f"{' long, '.join(_PAIR_COLUMNS)} long")
    # Dealt out as they are: few pairs come twice in a task, too few for adding up there once more.
    return counts.repartition("product_id").groupBy("product_id", "companion_id").agg(
        *[F.max(name).alias(name) for name in ("traits", "companion_traits")], F.sum("light").alias("light"))


def _added_up(pairs: list[np.ndarray], names: np.ndarray, traits: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(pairs), return_counts=True)
    first, second = np.divmod(keys, len(names))
    columns = [names[first], traits[first], counts, names[second], traits[second]]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], _PAIR_COLUMNS)
