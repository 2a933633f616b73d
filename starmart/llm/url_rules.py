"""Judge urls by pattern rules, running only the patterns whose rarest word occurs in the url.

A rule is an action and a pattern over the url's host and path.  ``||`` at its start anchors the pattern
at the beginning of a host label (the host itself or any subdomain), ``*`` stands for any run of
characters, ``^`` for one character that is neither a letter nor a digit or for the end; all else is
literal, and a pattern without ``||`` may match anywhere.

Every url splits into its words (runs of ASCII letters and digits).  A match must contain the literal
words of the pattern, so each rule is filed under the one that the fewest urls contain, and a url
fetches only the rules filed under its own words.  Of the rules that match, the longest pattern wins; of
equally long ones, the first listed.

Defined results: a NULL url, or one without ``://``, has an empty host and path, no rule fits it and it is
allowed; repeated rows are all returned; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

#: The rules travel with every task, so their number is bounded.
MAX_RULES = 100_000


class Rule(NamedTuple):
    action: str
    pattern: str


#: Host labels typical of advertising, adult, gambling and pharmacy spam.
SPAM_RULES = tuple(
    Rule("block", pattern)
    for pattern in (
        "||ads-track^", "||adserver^", "||adult-", "||casino-", "||cheap-pills^", "||doubleclick^",
        "||free-bets^", "||online-pharmacy^", "||spam-",
    )
)

_WORD = "[a-z0-9]+"


def host_rule(action: str, host_path: str) -> Rule:
    """A rule for a host with all its subdomains and for the paths that start as given."""
    return Rule(action, f"||{host_path}")


def _anchored(pattern: str) -> tuple[bool, str]:
    return pattern.startswith("||"), pattern.removeprefix("||")


def expression(pattern: str) -> str:
    """The regular expression of a pattern, for host and path."""
    label, rest = _anchored(pattern)
    parts = [{"*": ".*", "^": "(?:[^A-Za-z0-9]|$)"}.get(part) or re.escape(part) for part in re.split(r"([*^])", rest)]
    return ("^(?:[^/]*[.])?" if label else "") + "".join(parts)


def literal_words(pattern: str) -> list[str]:
    """Words that every match contains whole: those that end inside the pattern on both sides."""
    label, rest = _anchored(pattern)
    words = []
    for found in re.finditer(_WORD, rest.lower()):
        before, after = rest[: found.start()][-1:], rest[found.end():][:1]
        if (before or label) and before != "*" and after and after != "*":
            words.append(found.group())
    return words


def _lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for a NULL or a url without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return _lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _words(target: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(_lower(target), F.lit(f"({_WORD})"), 1))


def rule_index(targets: DataFrame, rules: list[Rule]) -> dict[str, list[int]]:
    """Rules by the literal word that occurs in the fewest rows of ``targets.words``.

    Only words of rules are counted, so the counts are as bounded as the rules.  Rules without a
    literal word are filed under the empty one, which every url fetches.
    """
    literals = [literal_words(rule.pattern) for rule in rules]
    wanted = targets.sparkSession.createDataFrame([(word,) for word in sorted(set(sum(literals, [])))], "word string")
    counts = targets.select(F.explode("words").alias("word")).join(F.broadcast(wanted), "word").groupBy("word").count()
    urls = dict(counts.collect())
    index: dict[str, list[int]] = {}
    for number, words in enumerate(literals):
        index.setdefault(min(words, key=lambda w: (urls.get(w, 0), w)) if words else "", []).append(number)
    return index


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``pattern`` (of the winning rule, else NULL) and ``verdict`` to ``pages``."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every task")
    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    target = F.concat("host", "path")
    index = rule_index(parts.select(_words(target).alias("words")), rules)
    order = sorted(range(len(rules)), key=lambda n: (-len(_anchored(rules[n].pattern)[1]), n))
    rank = {number: place for place, number in enumerate(order)}
    by_word = {word: sorted(rank[number] for number in numbers) for word, numbers in index.items()}
    ranked = [rules[number] for number in order]
    expressions = [re.compile(expression(rule.pattern), re.DOTALL) for rule in ranked]

    @arrow_udf(IntegerType())
    def winner(words: pa.Array, target: pa.Array) -> pa.Array:
        found = []
        for own, text in zip(words.to_pylist(), target.to_pylist(), strict=True):
            candidates = sorted({n for word in ("", *own) for n in by_word.get(word, ())})
            found.append(next((n for n in candidates if expressions[n].search(text)), None))
        return pa.array(found, pa.int32())

    chosen = parts.withColumn("_rule", winner(_words(target), target))
    table = F.array(*[F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.action).alias("action")) for r in ranked])
    rule = F.when(F.col("_rule").isNotNull(), F.get(table, F.col("_rule")))
    return chosen.withColumns(
        {"pattern": rule["pattern"], "verdict": F.coalesce(rule["action"], F.lit("allow"))}
    ).drop("_rule")
