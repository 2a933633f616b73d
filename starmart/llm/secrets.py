"""Find credentials in texts and tell live ones from examples by who else has them.

Candidates come from patterns: assignments to a secret-sounding name, cloud access keys and long
hexadecimal runs, which are always reported, and two broader kinds, issued token formats and opaque
mixed runs.  The hash of each candidate's value is counted over the whole corpus by distinct
repositories and distinct owners.  A value that many owners have, or that fills very many repositories of
each of its owners, was copied from documentation or a template; one that belongs to few owners, is in a
moderate number of their repositories and looks random is taken to be live.  Candidates of the broader
kinds are reported only when live.

Everything is built-in functions.  Counts aggregate on the map side first, so a value that occurs in a
large part of all documents costs one row per task.

Defined results: a NULL or empty text has no spans; a NULL owner counts as one owner; repeated rows
are reported alike and all returned; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.work_tables import document_key, stored


class Kind(NamedTuple):
    name: str
    pattern: str
    #: Group of the pattern that holds the secret itself, and its least length.
    group: int
    least: int
    #: Whether spans of this kind are reported whoever has them.
    always: bool


#: In the order in which spans that start together are listed.
KINDS = (
    Kind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 12, True,
    ),
    Kind("access", "AKIA[A-Z0-9]{14,}", 0, 18, True),
    Kind("hex", "[0-9a-f]{16,}", 0, 16, True),
    Kind(
        "issued",
        "gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{16,}"
        r"|eyJ[A-Za-z0-9_-]{10,}[.]eyJ[A-Za-z0-9_-]{10,}[.][A-Za-z0-9_-]+",
        0, 20, False,
    ),
    Kind("opaque", "[A-Za-z0-9_-]{24,}", 0, 24, False),
)

#: A value held by more owners than this is an example that was copied.
MOST_OWNERS = 2
#: So is one that is in more repositories than this for each owner.  A credential shared by a team's projects stays below.
MOST_REPOSITORIES = 100
REDACTED = "[SECRET]"

SPAN = "struct<start:int, rank:int, end:int, value:bigint, random:boolean>"


def _looks_random(value: Column) -> Column:
    """Digits and letters mixed, many different characters, and no word that marks an example."""
    characters = F.array_distinct(F.split(value, ""))
    return (
        value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.size(characters) >= 8)
        & ~value.rlike("(?i)example|sample|dummy|changeme|placeholder|xxxx|1234567")
    )


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind, leftmost first and without overlap, with their places in code points.

    The texts between matches and the matches themselves alternate, so their lengths add up to places.
    """
    pattern = F.lit(kind.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    steps = F.arrays_zip(between.alias("gap"), matches.alias("found"))

    def step(state: Column, item: Column) -> Column:
        start = state["place"] + item["gap"]
        end = start + F.length(item["found"])
        value = F.regexp_extract(item["found"], kind.pattern, kind.group)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.xxhash64(value).alias("value"), _looks_random(value).alias("random"),
        )
        long_enough = F.length(value) >= kind.least
        return F.struct(
            end.alias("place"),
            F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    empty = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("place"), empty.alias("spans"))
    inner = F.filter(steps, lambda item: item["found"].isNotNull())
    found = F.aggregate(inner, start, step, lambda state: state["spans"])
    return F.when(text.rlike(kind.pattern), found).otherwise(empty)


def candidate_spans(text: Column) -> Column:
    """All candidates of a text, by start and kind."""
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(whole, rank, kind) for rank, kind in enumerate(KINDS)]))


def value_owners(candidates: DataFrame) -> DataFrame:
    """Per candidate value: how many distinct ``owner`` and ``repository`` values have it."""
    return (
        candidates.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``document`` (its key), ``spans`` and ``live``.

    ``spans`` holds what is reported; ``live`` the part of all candidates that owner and repository counts call live.
    """
    found = stored(
        docs.select(
            "doc_id", document_key().alias("document"), F.col(owner).alias("owner"),
            F.col(repository).alias("repository"), candidate_spans(F.col("text")).alias("spans"),
        ),
        "secret-candidates",
    )
    candidates = found.select("document", "owner", "repository", F.explode("spans").alias("span")).withColumn(
        "value", F.col("span.value")
    )
    few = (F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES * F.col("owners"))
    owned = value_owners(candidates).where(few).select("value")
    live = (
        candidates.where("span.random").join(owned, "value")
        .groupBy("document").agg(F.collect_set("span").alias("live"))
    )
    always = [rank for rank, kind in enumerate(KINDS) if kind.always]
    own = F.filter("spans", lambda span: span["rank"].isin(always))
    joined = found.join(live, "document", "left")
    return joined.select(
        "doc_id", "document",
        F.array_sort(F.array_union(own, F.coalesce("live", F.array().cast(f"array<{SPAN}>")))).alias("spans"),
        F.coalesce("live", F.array().cast(f"array<{SPAN}>")).alias("live"),
    )


def _count(spans: str, rank: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["rank"] == rank)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def secret_report(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Per document: counts of the kinds always reported, a digest of their spans, all spans, live ones."""
    always = [(rank, kind.name) for rank, kind in enumerate(KINDS) if kind.always]
    base = F.filter("spans", lambda span: span["rank"].isin([rank for rank, _ in always]))
    return scan(docs, owner, repository).select(
        "doc_id",
        *[_count("spans", rank).alias(f"n_{name}") for rank, name in always],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
    )


def redacted_documents(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by a placeholder; ``n_chars`` follows if present."""
    live = (
        scan(docs, owner, repository).where(F.size("live") > 0)
        .groupBy("document").agg(F.array_sort(F.first("live")).alias("_live"))
        .withColumnRenamed("document", "_document")
    )

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["place"] + 1, span["start"] - state["place"])
        fresh = span["start"] >= state["place"]
        return F.struct(
            F.greatest(state["place"], span["end"]).alias("place"),
            F.when(fresh, F.concat(state["text"], gap, F.lit(REDACTED))).otherwise(state["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("place"), F.lit("").alias("text"))
    clean = F.aggregate(
        "_live", start, step,
        lambda state: F.concat(state["text"], F.substr(F.col("text"), state["place"] + 1)),
    )
    joined = docs.withColumn("_key", document_key()).join(live, F.col("_key") == F.col("_document"), "left")
    result = joined.withColumn("text", F.when(F.col("_live").isNotNull(), clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", F.when(F.col("_live").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType))
            .otherwise(F.col("n_chars")),
        )
    return result.select(*docs.columns)
