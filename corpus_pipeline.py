"""Prepare a text corpus for training: five stages over the table ``documents``.

1. quality rules drop documents that fail them;
2. of each group of near duplicates one document stays;
3. documents that hold benchmark questions are dropped;
4. live credentials are replaced by a placeholder;
5. texts are encoded into token ids.

Every stage takes all rows that the one before returned and returns rows with the columns of
``documents``; the last returns token ids.  ``run`` writes each stage's rows as Parquet under the shared
checkpoint folder, so a lost executor costs one stage's tasks at most.  The stages lower the session's
Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import bpe, decontamination, quality_rules, secrets, simhash
from starmart.llm.queries import tokenizer_file
from starmart.llm.work_tables import stored
from starmart.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Texts reach Python in batches of at most this size.
BATCH_BYTES = "8m"


def bounded_batches(spark: SparkSession) -> None:
    """Keep Python workers small: they stay alive between stages, next to an executor that is in full use."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bounded_batches(spark)
    return quality_rules.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bounded_batches(spark)
    return simhash.deduplicated(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bounded_batches(spark)
    return decontamination.clean_documents(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bounded_batches(spark)
    return secrets.redacted_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bounded_batches(spark)
    return bpe.encoded_documents(docs, tokenizer_file()).select("doc_id", "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
