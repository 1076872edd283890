"""Toxic passages as segments of unusually high word scores.

A token's score is its log-odds of toxic against other labelled documents, under
a Dirichlet prior from both. Tokens are words and their first letters, which catch
inflected forms that no labelled document has. All other words lower a running score a little, so
a passage stands out where telling words lie close together. Extreme-value
statistics say how surprising a text's best passage is for its length, and a
logistic curve fitted on labelled documents turns that into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cirrus.llm.decontamination import NOT_WORD
from cirrus.llm.tables import materialize, read_corpus
from cirrus.llm.tokens import slices
from cirrus.llm.words import Words, find_words, mix

DRIFT = 0.03
STEMS = (4, 6)
SEARCH_SPACE = 0.1
TABLE = 1 << 20
FOUND = "doc {}, n_words long, surprise double, passages array<struct<first_word:long,n_words:long,score:double>>"


@dataclass
class Scores:
    """Hashes of telling words in ascending order, their scores, and the decay rate of chance scores."""

    words: np.ndarray
    values: np.ndarray
    rate: float


def tokens(words: Words) -> np.ndarray:
    """Hashes of each word's tokens, one column each: the word, and its first bytes in two lengths (0 if it is shorter)."""
    return np.stack([words.hashes(), *(words.prefixes(n) for n in STEMS)], 1)


def word_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and other texts of ``labelled`` (``text``, ``toxic``) have each token, given by its hash.

    A token counts once per text, so that one text repeating it does not decide its score.
    """

    def run(batches):
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = find_words(part.column("text"), NOT_WORD)
            text = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(words.bounds) * (1 + len(STEMS)))
            hashes = tokens(words).ravel()
            text, hashes = text[hashes != 0], hashes[hashes != 0]
            _, once = np.unique(mix(hashes + mix(text)), return_index=True)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[text[once]]
            keys, at = np.unique(hashes[once], return_inverse=True)
            n_toxic = np.bincount(at[toxic], minlength=len(keys))
            n_other = np.bincount(at[~toxic], minlength=len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(n_toxic), pa.array(n_other)], names=["word", "n_toxic", "n_other"]
            )

    counts = labelled.select("text", "toxic").mapInArrow(run, "word long, n_toxic long, n_other long")
    return counts.groupBy("word").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"))


def learn_scores(counts: DataFrame, prior: float = 1000.0, least_z: float = 6.0, max_words: int = 100_000) -> Scores:
    """Scores of the tokens that are typical of toxic texts.

    The prior has the weight of ``prior`` tokens, shared out as in all labelled texts, and half a
    token for each. Tokens count if toxic texts have them ``least_z`` standard deviations more often
    than by chance; the ``max_words`` surest are kept.
    """
    n_toxic, n_other = counts.agg(F.coalesce(F.sum("n_toxic"), F.lit(0)), F.coalesce(F.sum("n_other"), F.lit(0))).first()
    if not n_toxic or not n_other:
        return Scores(np.empty(0, np.uint64), np.empty(0), 1.0)
    both = F.col("n_toxic") + F.col("n_other")
    share = 0.5 + prior * both / (n_toxic + n_other)

    def log_odds(n: Column, total: int) -> Column:
        return F.log((n + share) / (total + prior - n - share))

    odds = log_odds(F.col("n_toxic"), n_toxic) - log_odds(F.col("n_other"), n_other)
    expected = both * n_toxic / (n_toxic + n_other)
    sure = counts.select("word", "n_other", odds.alias("odds"), ((F.col("n_toxic") - expected) / F.sqrt(expected)).alias("z"))
    sure = sure.filter((F.col("z") >= least_z) & (F.col("odds") > 0)).orderBy(F.desc("z"), "word").limit(max_words)
    rows = sorted((r.word % 2**64, r.odds, r.n_other) for r in sure.collect())
    values = np.array([r[1] for r in rows])
    chance = np.array([r[2] + 0.5 for r in rows]) / n_other
    return Scores(np.array([r[0] for r in rows], np.uint64), values, _decay_rate(values, chance))


def _decay_rate(values: np.ndarray, chance: np.ndarray) -> float:
    """The rate at which high segment scores become rare in other texts: where the mean of exp(rate x score) is 1."""
    low, high = 1e-6, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = float((chance * np.exp(rate * values)).sum() + (1 - chance.sum()) * math.exp(-rate * DRIFT))
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def segments(places: list[int], values: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in time linear in the telling words.

    ``places`` and ``values`` are the telling words' numbers and scores; every other word scores ``-DRIFT``.
    """
    found: list[tuple[int, int, float, float, int]] = []
    running, seen = 0.0, 0
    for place, value in zip(places, values):
        left = running - DRIFT * (place - seen)
        right = running = left + value
        seen = place + 1
        first, at = place, len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= left:
                at = found[at][4]
            if at < 0 or found[at][3] >= right:
                break
            first, left = found[at][0], found[at][2]
            del found[at:]
            at -= 1
        found.append((first, place, left, right, at))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def _telling(found: np.ndarray, maybe: np.ndarray, model: Scores) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of words with a scored token, and the highest score among each one's tokens."""
    word, column = np.nonzero(maybe[found % TABLE])
    if not len(word):
        return word, np.empty(0)
    hashes = found[word, column]
    nearest = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    same = model.words[nearest] == hashes
    at, first = np.unique(word[same], return_index=True)
    return at, np.maximum.reduceat(model.values[nearest[same]], first) if len(at) else np.empty(0)


def find_passages(docs: DataFrame, scores: Scores, keep: list[str], least_surprise: float = 3.0) -> DataFrame:
    """Columns ``keep`` of every row as ``doc``, with ``n_words``, ``surprise`` and the significant ``passages``.

    ``surprise`` is minus the logarithm of how many passages as good as the best one chance
    would put into a text of this length. Texts without a telling word have the least.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    rows = docs.select(F.struct(*keep).alias("doc"), "text")
    kind = rows.schema["doc"].dataType.simpleString()

    def run(batches):
        model = shared.value
        maybe = np.zeros(TABLE, bool)
        maybe[model.words % TABLE] = True
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = find_words(part.column("text"), NOT_WORD)
            at, values = _telling(tokens(words), maybe, model)
            cuts = np.searchsorted(at, words.bounds).tolist()
            surprise, passages = [], []
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                first, n = int(words.bounds[i]), int(words.bounds[i + 1] - words.bounds[i])
                chance = math.log(SEARCH_SPACE * (n + 10))
                found = segments((at[a:b] - first).tolist(), values[a:b].tolist()) if b > a else []
                surprise.append(model.rate * max((s for *_, s in found), default=0.0) - chance)
                passages.append([
                    {"first_word": x, "n_words": y - x + 1, "score": s} for x, y, s in found if model.rate * s - chance >= least_surprise
                ])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(np.diff(words.bounds)), pa.array(surprise, pa.float64()),
                 pa.array(passages, pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64(), "score": pa.float64()})))],
                names=["doc", "n_words", "surprise", "passages"],
            )

    return rows.mapInArrow(run, FOUND.format(kind))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull to 0."""
    if len(x) == 0 or y.min() == y.max():
        return 0.0, -10.0
    data = np.stack([x, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -30, 30)))
        slope = data.T @ (p - y) + 0.01 * w
        w -= np.linalg.solve((data.T * (p * (1 - p) + 1e-9)) @ data + 0.01 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 100_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``passages`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; the model learns from the ``max_labels`` of them that come first by
    a hash of the id, which bounds what is sent to the executors and back. Null texts are empty
    ones. Without labels of both kinds every score is near 0.
    """
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    known = F.broadcast(materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labels), "toxic-labels"))
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    scores = learn_scores(materialize(word_counts(labelled), "toxic-words"))
    trained = find_passages(labelled, scores, ["toxic"]).select("doc.toxic", "surprise").toPandas()
    slope, offset = fit_curve(trained["surprise"].to_numpy(float), trained["toxic"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.col("surprise") * slope + offset)))
    found = find_passages(docs, scores, ["doc_id"])
    return found.select("doc.doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "passages")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus(spark, base_dir, "labels").filter(~held_out)
    scored = score_toxicity(read_corpus(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
