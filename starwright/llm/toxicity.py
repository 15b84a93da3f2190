"""Score documents for toxicity by their maximum-scoring word segments.

A token is a word or its first few letters, since insults are inflected and compounded. Tokens are
scored by how many more toxic than other labelled documents hold them: log-odds with a Dirichlet
prior that follows the tokens' overall frequency, so rare tokens need more evidence. Tokens
whose log-odds are significant form the lexicon. A word scores as its best token there; every
word without one costs a little. A linear-time scan then finds all maximal-scoring segments of a
text, its toxic passages.

Long texts reach high scores by chance. By extreme-value theory the expected number of
chance segments that score S or more in n words is proportional to ``n * exp(-S)``, so a
passage counts by ``S - log(n)``. A logistic model of the best passage, the sum of all significant
passages and the share of lexicon words turns this into a probability.

The lexicon and the model are learned from at most ``TRAINING_ROWS`` labelled documents,
chosen by hash. Language, source and id are never inputs. NULL and empty texts have no
segment and get the probability that the model gives to texts without any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import kept
from starwright.llm.words import NOT_LETTERS, Words, distinct_sorted, hashed_words

TRAINING_ROWS = 50_000
HEADS = (4, 5, 6, 7, 9)  # lengths of the word beginnings that count as tokens
PRIOR_SHARE = 0.02  # weight of the prior, as a share of all counts
SIGNIFICANT = 4.0  # standard errors
LEXICON_TOKENS = 100_000  # the most significant tokens are kept
MARKS = 1 << 22  # places of the table that sorts out most words without a search


class Lexicon:
    """Token scores by hash, and the cost of a word without any token here."""

    def __init__(self, tokens: np.ndarray, scores: np.ndarray, cost: float):
        order = np.argsort(tokens)
        self.tokens, self.scores, self.cost = tokens[order], scores[order], cost
        self.marks = np.zeros(MARKS, bool)
        self.marks[tokens & np.uint64(MARKS - 1)] = True

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of words with a token in the lexicon, and the scores of their best ones."""
        best = np.zeros(len(words.hashes))
        for tokens in (words.hashes, *words.heads.T):
            maybe = np.flatnonzero(self.marks[tokens & np.uint64(MARKS - 1)])
            if len(maybe):
                at = np.minimum(np.searchsorted(self.tokens, tokens[maybe]), len(self.tokens) - 1)
                known = self.tokens[at] == tokens[maybe]
                best[maybe[known]] = np.maximum(best[maybe[known]], self.scores[at[known]])
        places = np.flatnonzero(best)
        return places, best[places]


def segments(places: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first word, last word, score)`` in time linear in the hits.

    ``places`` are words with positive ``scores``; each word between them costs ``cost``.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        before = total - cost * (place - last - 1)
        total, last = before + score, place
        new = (place, place, before, total)
        # A segment grows backwards over those that it gains from: ones that start lower and end lower.
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= new[2]:
                k -= 1
            if k < 0 or found[k][3] >= new[3]:
                found.append(new)
                break
            new = (found[k][0], new[1], found[k][2], new[3])
            del found[k:]
    return [(a, b, after - before) for a, b, before, after in found]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Token scores from ``labelled (text, toxic)``, with ``toxic`` 0 or 1.

    A token counts once per document, so one that repeats by chance does not become suspicious.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for words in hashed_words(batch.column(0), NOT_LETTERS, HEADS):
                tokens = np.column_stack([words.hashes, words.heads])
                once, first = distinct_sorted(tokens.ravel(), words.first * tokens.shape[1])
                marks = np.repeat(toxic[words.begin:words.begin + len(words.counts)], np.diff(first))
                values, at = np.unique(once, return_inverse=True)
                bad = np.bincount(at, marks, len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(values)) - bad)],
                    ["token", "toxic", "other"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "token long, toxic long, other long")
    counts = kept(counts.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "token-counts")
    toxic, other = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("other"), F.lit(0))).first()
    if not toxic or not other:
        return Lexicon(np.empty(0, np.uint64), np.empty(0), 0.0)
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("other"))

    def log_odds(n: str, total: int) -> Column:
        return F.log((F.col(n) + prior) / (total + PRIOR_SHARE * (toxic + other) - F.col(n) - prior))

    score = log_odds("toxic", toxic) - log_odds("other", other)
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
    rows = (counts.select("token", "toxic", score.alias("score"), (score / error).alias("z")).where(F.col("z") > SIGNIFICANT)
            .orderBy(F.desc("z"), "token").limit(LEXICON_TOKENS).collect())
    share = min(0.5, sum(r.toxic for r in rows) / toxic)
    return Lexicon(np.array([r.token for r in rows], np.int64).view(np.uint64), np.array([r.score for r in rows], float),
                   float(-np.log1p(-share)))


def _features(n_words: int, found: list[tuple[int, int, float]], hits: int) -> tuple[float, float, float]:
    """Best passage, sum of significant passages, and share of lexicon words."""
    if not found:
        return 0.0, 0.0, 0.0
    chance = np.log(max(n_words, 1))
    values = [score - chance for _, _, score in found]
    return max(values) + 10.0, sum(v for v in values if v > 0), 100.0 * hits / n_words


def toxic_passages(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs (doc_id, text)`` with its features and passages ``(first_word, last_word, score)``.

    ``passages`` holds the segments that score above chance, ``S > log(n)``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        shape = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for words in hashed_words(batch.column(1), NOT_LETTERS, HEADS):
                places, scores = known.hits(words)
                bounds = np.searchsorted(places, words.first).tolist()
                features, passages = [], []
                for a, b, begin, n in zip(bounds[:-1], bounds[1:], words.first.tolist(), words.counts.tolist()):
                    found = segments((places[a:b] - begin).tolist(), scores[a:b].tolist(), known.cost) if b > a else []
                    features.append(_features(n, found, b - a))
                    passages.append([{"first_word": x, "last_word": y, "score": s} for x, y, s in found if s > np.log(n)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.begin, len(words.counts)), pa.array(features, pa.list_(pa.float64())),
                     pa.array(passages, shape)], ["doc_id", "features", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, features array<double>, passages array<struct<first_word:long,last_word:long,score:double>>")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, the constant first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score, passages)`` for every row of ``docs (doc_id, text)``.

    ``labels (doc_id, toxic)`` are those that may be learned from. Without labels of both
    kinds every score is 0.
    """
    sample = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # TRAINING_ROWS pairs of numbers
    labelled = kept(labelled, "labelled")
    lexicon = learn_lexicon(labelled)
    found = toxic_passages(docs, lexicon)
    rows = (toxic_passages(labelled, lexicon).select("doc_id", "features").join(F.broadcast(sample), "doc_id")
            .select("features", "toxic").limit(2 * TRAINING_ROWS).toPandas())
    if rows["toxic"].nunique() < 2:
        return found.select("doc_id", F.lit(0.0).alias("score"), "passages")
    weights = fit_logistic(np.array(rows["features"].tolist()), rows["toxic"].to_numpy(float)).tolist()
    total = F.lit(weights[0])
    for i, weight in enumerate(weights[1:]):
        total = total + weight * F.col("features")[i]
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), "passages")
