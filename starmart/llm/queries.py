"""The corpus operators applied to the tables ``documents`` and ``pages`` of one folder.

Each function takes a session and the folder and returns one row per document or page, with digests in
place of long texts so that results are cheap to keep and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, decontamination, licenses, ngram_model, page_text, quality_model, quality_rules, ranked_search, repeated_passages, secrets, simhash, token_alignment, url_rules
from starmart.llm.license_templates import PHRASES, TEMPLATES
from starmart.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

#: Hosts and paths that are blocked or allowed whatever the spam rules say.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def tokenizer_file() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, site rule that decides on it (if any) and verdict: allow or block."""
    site_rules = [url_rules.host_rule(*rule) for rule in SITE_RULES]
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    by_site = url_rules.judge_urls(pages, site_rules)
    by_pattern = url_rules.judge_urls(by_site.withColumnsRenamed({"pattern": "site_pattern", "verdict": "site_verdict"}), list(url_rules.SPAM_RULES))
    return by_pattern.select(
        "page_id", "host", "path",
        F.substr("site_pattern", F.lit(3)).alias("rule"),
        F.when(F.col("site_pattern").isNotNull(), F.col("site_verdict")).otherwise(F.col("verdict")).alias("verdict"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens and digests of its token ids and of its decoded text."""
    return bpe.token_digests(read_table(spark, folder, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept, judged with its source as host."""
    return quality_rules.document_verdicts(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credential spans, judged live or copied by how many sources have them."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark question found in a document, with the share of the question that is there."""
    found = decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "share")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text, without menus, notices, adverts, comments and other furniture."""
    return page_text.page_texts(read_table(spark, folder, "pages"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality as voted by simple labellers and as scored by the model that learnt from them."""
    flags = read_table(spark, folder, "labels").select("doc_id", (F.col("toxic") == 1).alias("flagged"))
    return quality_model.quality_scores(read_table(spark, folder, "documents"), flags)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of the documents outside the held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return ngram_model.text_scores(read_table(spark, folder, "documents"), held_out)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document's text is repeated anywhere in the corpus, and a digest of the rest."""
    cut = repeated_passages.without_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence mentions and notices; ``score`` is the share of its words that belong to them."""
    found = licenses.license_places(read_table(spark, folder, "documents"), (*PHRASES, *TEMPLATES))
    named = F.filter("places", lambda place: place["template"].isin([phrase.name for phrase in PHRASES]))
    starts = F.col("_named.first_word")
    return found.withColumn("_named", named).select(
        "doc_id",
        "n_words",
        F.size("_named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.col("_named.label"))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.col("places.label"))), ",").alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers' tokens align in every document, and how common its links are in the corpus."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    files = token_alignment.Tokenizers(*(os.path.join(tokenizers, name) for name in ALIGNED_TOKENIZERS))
    return token_alignment.aligned_documents(read_table(spark, folder, "documents"), files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most weighted terms with each benchmark item."""
    return ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=10)
