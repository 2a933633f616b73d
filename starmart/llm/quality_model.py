"""Classify document quality without labels: noisy labellers vote, and a text model learns from them.

Simple labellers look at one measure each and vote good, bad or nothing.  How documents are distributed
over the few thousand possible patterns of votes is counted over the whole corpus, and
expectation-maximisation on those counts estimates how accurate each labeller is and how probably a
document with a given pattern is good.  Documents are bad for unlike reasons, and most bad ones have a
single bad vote, so there is one kind of bad documents for each labeller beside the good ones.  The
probabilities are the training labels of a linear model over hashed words, word endings and repetitions,
fitted to a bounded sample and applied to every document.  A document is kept if the votes and the model
both find it good: a few insults in a long text hardly move the model.

One labeller looks for insults: a short list, and words learnt from documents that people flagged.

Defined results: a NULL or empty text has no words, is voted bad and scores low; repeated rows are scored
alike and all returned; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, LongType

from starmart.llm.byte_spans import LOWER, SpanHasher, mix, text_slices, word_bounds
from starmart.llm.quality_rules import with_measures
from starmart.llm.work_tables import document_key, stored

#: Documents that the linear model is fitted to.
SAMPLE = 3000
#: Hashed features, a power of two.
DIMENSIONS = 1 << 16
#: Flagged and unflagged documents that insults are learnt from.
LABELLED = 20_000
#: Flagged documents that a word must be in to count as an insult, and their least share among all with it.
FLAGGED_DOCUMENTS, FLAGGED_SHARE = 10, 0.9

#: At most this share of a labeller's bad votes is taken to fall on good documents.
MISTAKEN = 0.1

#: Common insults, in lower case and without spaces.
INSULTS = (
    "bastard clown creep cretin degenerate disgusting dumb dumbass fool freak garbage idiot idiotic idiots imbecile "
    "jerk loser losers lowlife moron moronic morons parasite pathetic pig retard scum scumbag stupid trash vermin "
    "worthless abruti connard connasse crétin débile imbécile ordure salaud salope arschloch abschaum depp dummkopf "
    "dreckskerl idioten trottel vollidiot wichser basura cabrón escoria estúpido estúpida gilipollas idiota imbécil pendejo"
).split()
#: A word that repeats the one before it.
_AGAIN = r"(?<!\S)(\S++)(?=\s+\1(?!\S))"


_AFTER = np.frombuffer(b".,;:!?", dtype=np.uint8)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, 0).when(good, 2).otherwise(1)


def votes() -> dict[str, Column]:
    """Each labeller's vote on a document with measures: 0 bad, 1 nothing, 2 good.

    Being short is no fault, and in a short text one repeated line or one quoted value is a large share, so
    repetition and marks speak against longer texts only.
    """
    long = F.col("n_words") >= 40
    words = F.greatest("n_words", F.lit(1))
    size = F.greatest(F.length("text"), F.lit(1))
    capitals = F.length(F.regexp_replace("text", r"[^\p{Lu}]", ""))
    marks = F.length(F.regexp_replace("text", r"[\p{L}\p{N}\s]", ""))
    again = F.regexp_count("text", F.lit(_AGAIN))
    return {
        "length": _vote(F.col("n_words") == 0, long),
        "repetition": _vote(long & (F.col("n_repeat_words") * 2 > words), F.col("n_repeat_words") * 5 < words),
        "symbols": _vote(F.col("n_symbols") * 10 > words, F.col("n_symbols") * 50 <= words),
        "capitals": _vote(capitals * 10 > size * 3, capitals * 10 < size),
        "marks": _vote(long & (marks * 10 > size), marks * 20 < size),
        "lines": _vote(F.col("n_dup_lines") * 20 > words, F.col("n_dup_lines") == 0),
        "insults": _vote(F.col("n_insults") >= 2, F.col("n_insults") == 0),
        "runs": _vote(again * 5 > words, again * 20 < words),
    }


def pattern_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """For each pattern of votes, the probability that a document with it is good.

    Votes are taken as independent given the kind of document: good, or bad as one of the labellers sees it.
    Labellers start out trusted, which settles what each kind stands for.  What no labeller calls bad is good.
    """
    bad = (patterns == 0).T
    accused = bad.any(axis=0)
    good = np.where(accused, 0.1, 1.0)
    kinds = np.vstack([good, (1 - good) * bad / np.maximum(bad.sum(axis=0), 1)])
    shown = np.eye(3)[patterns]
    most_mistakes = (MISTAKEN * (bad @ counts) + 0.1) / counts.sum()
    for _ in range(rounds):
        share = kinds * counts
        rates = np.einsum("cp,plv->clv", share, shown) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        # A vote that no other labeller shares could else drift to either side.
        rates[0, :, 0] = np.minimum(rates[0, :, 0], most_mistakes)
        prior = (share.sum(axis=1) + 0.1) / (share.sum() + 0.1 * len(share))
        logs = np.einsum("plv,clv->cp", shown, np.log(rates)) + np.log(prior)[:, None]
        logs[1:, ~accused] = -np.inf
        kinds = np.exp(logs - logs.max(axis=0))
        kinds /= kinds.sum(axis=0)
    return kinds[0]


def _bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every word, with A-Z in lower case and without marks after it."""
    start, end, text = word_bounds(data, offsets)
    for _ in range(2):
        end = end - ((end - start > 1) & np.isin(data[end - 1], _AFTER))
    return text, SpanHasher(LOWER[data], seed=5).spans(start, end)


def insult_hashes(texts: DataFrame | None = None) -> np.ndarray:
    """Hashes of the listed insults and of words found almost only in flagged ``texts`` (text, flagged).

    The many flagged documents that a word needs bound the number of words by the size of the sample.
    """
    line = np.frombuffer(" ".join(INSULTS).encode(), dtype=np.uint8)
    _, listed = _bare_words(line, np.array([0, len(line)]))
    if texts is None:
        return listed

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                text, word = _bare_words(data, offsets)
                order = np.lexsort((word, text))
                text, word = text[order], word[order]
                new = np.ones(len(word), dtype=bool)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                flagged = batch["flagged"].take(pa.array(first + text[new]))
                yield pa.RecordBatch.from_arrays([pa.array(word[new].view(np.int64)), flagged], ["word", "flagged"])

    learnt = (
        texts.select("text", "flagged").mapInArrow(rows, "word bigint, flagged boolean")
        .groupBy("word").agg(F.count_if("flagged").alias("flagged"), F.count(F.lit(1)).alias("all"))
        .where((F.col("flagged") >= FLAGGED_DOCUMENTS) & (F.col("flagged") >= FLAGGED_SHARE * F.col("all")))
    )
    return np.union1d(listed, learnt.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and feature number of every feature in a run of texts."""
    start, end, text = word_bounds(data, offsets)
    if not len(start):
        return text, start
    exact = SpanHasher(data, seed=2)
    words = SpanHasher(LOWER[data], seed=3).spans(start, end)
    endings = exact.spans(np.maximum(start, end - 2), end)
    case = np.isin(data[start], np.arange(65, 91)).astype(np.uint64) + 2 * np.isin(data[end - 1], np.arange(65, 91))
    order = np.lexsort((words, text))
    again = np.zeros(len(start), dtype=np.uint64)
    again[order[1:]] = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    near = np.zeros(len(start), dtype=np.uint64)
    near[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    kinds = [words, endings, mix(case.astype(np.uint64) + np.uint64(11)), mix(near * np.uint64(2) + again + np.uint64(101))]
    return np.tile(text, len(kinds)), (np.concatenate(kinds) % np.uint64(DIMENSIONS)).astype(np.int64)


def fit_linear(text: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model with soft labels, both classes weighing the same."""
    weights, offset = np.zeros(DIMENSIONS), 0.0
    balance = np.where(label > 0.5, 0.5 / max(1, (label > 0.5).sum()), 0.5 / max(1, (label <= 0.5).sum()))
    speed = np.zeros(DIMENSIONS)
    for _ in range(rounds):
        score = np.bincount(text, weights=weights[feature] * value, minlength=len(label)) + offset
        error = (label - 1 / (1 + np.exp(-score))) * balance
        speed = 0.9 * speed + np.bincount(feature, weights=error[text] * value, minlength=DIMENSIONS) - 1e-5 * weights
        weights += 20 * speed
        offset += 2 * error.sum()
    return weights, offset


def _sample_features(sample: DataFrame) -> DataFrame:
    """Distinct features of each sampled text with their share of its words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                text, feature = hashed_features(data, offsets)
                size = np.maximum(np.bincount(text, minlength=len(offsets) - 1), 1)
                pair, count = np.unique(text * DIMENSIONS + feature, return_counts=True)
                text, feature = pair // DIMENSIONS, pair % DIMENSIONS
                yield pa.RecordBatch.from_arrays(
                    [batch["document"].take(pa.array(first + text)), pa.array(feature), pa.array(count / size[text])],
                    ["document", "feature", "value"],
                )

    return sample.select("document", "text").mapInArrow(rows, "document bigint, feature bigint, value double")


def _labelled_texts(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Distinct texts of a bounded random part of the documents in ``flags`` (doc_id, flagged)."""
    chosen = flags.where("flagged IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "flagged").dropDuplicates(["text"])


def quality_scores(docs: DataFrame, flags: DataFrame | None = None, sample: int = SAMPLE) -> DataFrame:
    """One row per document: ``doc_id``, ``weak_label`` (probability from votes), ``score`` and ``kept``.

    ``flags`` tells of some documents whether people flagged them as abusive (doc_id, flagged).
    """
    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names = list(votes())
    insults = insult_hashes(None if flags is None else _labelled_texts(slim, flags))

    @arrow_udf(LongType())
    def insults_in(column: pa.Array) -> pa.Array:
        parts = [np.zeros(0, dtype=np.int64)]
        for _, data, offsets in text_slices(column):
            text, word = _bare_words(data, offsets)
            parts.append(np.bincount(text[np.isin(word, insults)], minlength=len(offsets) - 1))
        return pa.array(np.concatenate(parts))

    voted = stored(
        with_measures(slim).withColumn("n_insults", insults_in("text"))
        .select("doc_id", document_key().alias("document"), F.array(*votes().values()).alias("votes")),
        "quality-votes",
    )
    counted = voted.groupBy("votes").count().toArrow().sort_by("count")
    if not counted.num_rows:
        return voted.select("doc_id", *[F.lit(0.0).alias(name) for name in ("weak_label", "score")], F.lit(False).alias("kept"))
    patterns = np.array(counted["votes"].to_pylist()).reshape(-1, len(names))
    good = pattern_probabilities(patterns, counted["count"].to_numpy())
    labels = docs.sparkSession.createDataFrame(
        [(row, value) for row, value in zip(patterns.tolist(), good.tolist(), strict=True)], "votes array<int>, weak_label double"
    )
    labelled = voted.join(F.broadcast(labels), "votes")

    # Keys are hashes, so the smallest ones are a random sample.  Texts with insults are left out: in form
    # they are like good ones, which a model of shares of features would be taught to reject.
    formal = labelled.where(F.get("votes", F.lit(names.index("insults"))) != 0)
    chosen = stored(formal.select("document", "weak_label").distinct().orderBy("document").limit(sample), "quality-sample")
    texts = slim.withColumn("document", document_key()).join(F.broadcast(chosen.select("document")), "document", "left_semi")
    features = _sample_features(texts.dropDuplicates(["document"])).toArrow()
    truth = chosen.toArrow()
    document = truth["document"].to_numpy()
    order = np.argsort(document)
    text = order[np.searchsorted(document[order], features["document"].to_numpy())]
    weights, offset = fit_linear(text, features["feature"].to_numpy(), features["value"].to_numpy(), truth["weak_label"].to_numpy())
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for _, data, offsets in text_slices(column):
            own, feature = hashed_features(data, offsets)
            size = np.maximum(np.bincount(own, minlength=len(offsets) - 1), 1)
            total = np.bincount(own, weights=model.value[feature], minlength=len(offsets) - 1) / size + offset
            parts.append(np.where(np.bincount(own, minlength=len(offsets) - 1) > 0, 1 / (1 + np.exp(-total)), 0.0))
        return pa.array(np.concatenate(parts))

    scored = slim.select("doc_id", document_key().alias("document"), score("text").alias("score"))
    # Equal documents have equal votes.
    weak = labelled.groupBy("document").agg(F.first("weak_label").alias("weak_label"))
    good = (F.col("score") >= 0.5) & (F.col("weak_label") >= 0.5)
    return scored.join(weak, "document").select("doc_id", "weak_label", "score", good.alias("kept"))
