"""Toxic passages: maximum-scoring runs of words under log-odds learnt from labelled documents.

Every word has a score: the log-odds that it comes from a toxic text if it is marked as toxic, else a small
penalty. A linear scan finds all maximal runs of positive total. How surprising the best run is in a clean text
of that length follows an extreme-value law, whose tail gives the document's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonspark.llm.samples import labelled_texts

#: Labelled documents to learn from, about; memory and broadcasts stay the same at every corpus size.
LABELLED_ROWS = 20_000

#: Pseudo-documents of the Dirichlet prior.
PRIOR = 30.0

#: Least log-odds, z-score and toxic documents of a marked term.
LEAST_ODDS, LEAST_Z, LEAST_DOCUMENTS = 3.0, 3.0, 3

#: Score of a word that is not marked, and the highest score of one that is.
PENALTY, HIGHEST = -0.5, 8.0

#: A word also stands for its beginnings, so that inflected forms of a marked stem are found.
STEM_LENGTHS = range(4, 8)

#: Counted terms a task holds before it passes them on, and words in a worker's cache.
HELD = 400_000

RESULT = "score double, n_words long, passages array<struct<first_word: long, last_word: long, score: double>>"


def terms(word: str) -> list[str]:
    """The word without punctuation around it, and its beginnings (each marked by a star)."""
    word = word.strip(".,;:!?\"'()[]{}#*$%&|<>")
    return [word, *(f"{word[:k]}*" for k in STEM_LENGTHS if k <= len(word))] if word else []


def marked_terms(texts: DataFrame) -> dict[str, float]:
    """Log-odds of the terms that labelled texts show to be toxic, by documents that hold them."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = Counter(), Counter()

        def rows() -> pd.DataFrame:
            out = pd.DataFrame([(t, c, k) for k in (0, 1) for t, c in found[k].items()], columns=["term", "documents", "label"])
            found[0].clear(), found[1].clear()
            return out

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found[label == 1].update({t for word in set((text or "").lower().split()) for t in terms(word)})
                if len(found[0]) + len(found[1]) > HELD:
                    yield rows()
        yield rows()

    toxic, clean = (F.sum(F.when(F.col("label") == k, F.col("documents")).otherwise(0)) for k in (1, 0))
    n_toxic, n_clean = (texts.where(F.col("label") == k).count() for k in (1, 0))
    counted = texts.select("text", "label").mapInPandas(count, "term string, documents long, label int").groupBy("term").agg(toxic.alias("toxic"), clean.alias("clean"))
    prior = PRIOR * (F.col("toxic") + F.col("clean")) / max(n_toxic + n_clean, 1)
    odds = [F.log((F.col(c) + prior) / (n + PRIOR - F.col(c) - prior + 0.5)) for c, n in (("toxic", n_toxic), ("clean", n_clean))]
    log_odds = odds[0] - odds[1]
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    rows = counted.where(F.col("toxic") >= LEAST_DOCUMENTS).where((log_odds >= LEAST_ODDS) & (log_odds / error >= LEAST_Z)).select("term", F.least(log_odds, F.lit(HIGHEST)).alias("score"))
    return {row["term"]: row["score"] for row in rows.collect()}


class WordScores(dict):
    """Scores by lower-case word, worked out from its terms at first sight."""

    def __init__(self, marked: dict[str, float]):
        super().__init__()
        self.marked = marked

    def __missing__(self, word: str) -> float:
        score = max((self.marked.get(t, PENALTY) for t in terms(word)), default=PENALTY)
        if len(self) >= HELD:
            self.clear()
        if len(word) <= 64:
            self[word] = score
        return score


@lru_cache(maxsize=2)
def word_scores(marked: Broadcast) -> WordScores:
    """A worker's own scores, kept from task to task."""
    return WordScores(marked.value)


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal runs of positive total as (first word, last word, total), in time linear in the words."""
    totals = np.cumsum(scores)
    runs: list[tuple[float, float, int, int, int]] = []  # total before, total after, first, last, nearest earlier run that starts lower
    for at in map(int, np.flatnonzero(scores > 0)):
        before, after, first = totals[at] - scores[at], totals[at], at
        while True:
            below = len(runs) - 1
            while below >= 0 and runs[below][0] >= before:
                below = runs[below][4]
            if below < 0 or runs[below][1] >= after:
                runs.append((before, after, first, at, below))
                break
            before, first = runs[below][0], runs[below][2]
            del runs[below:]
    return [(first, last, float(after - before)) for before, after, first, last, _ in runs]


@dataclass
class ToxicityModel:
    marked: dict[str, float]
    #: Of the extreme-value law: runs of a total over s in n clean words number about density * n * exp(-decay * s).
    decay: float
    density: float
    #: Chance in clean text at which a document is as likely toxic as not.
    even: float

    def chance(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Chance of a run of at least this total in a clean text of so many words."""
        return np.where(best > 0, -np.expm1(-self.density * n_words * np.exp(-self.decay * best)), 1.0)

    def score(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return self.even / (self.even + self.chance(best, n_words))


def fit(docs: DataFrame, sample: DataFrame) -> ToxicityModel:
    """A model from the documents that `sample` (doc_id, label; of bounded size) labels.

    Terms are learnt from four fifths of them and the extreme-value law from the rest. Without toxic examples
    no word is marked, and every text scores low.
    """
    texts = labelled_texts(docs, sample)
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    marked = marked_terms(texts.where(~calibrates))
    shared = docs.sparkSession.sparkContext.broadcast(marked)

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_scores(shared)
        for batch in batches:
            scores = [np.array([known[w] for w in (t or "").lower().split()]) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "n": [len(s) for s in scores], "hits": [s[s > 0] for s in scores], "runs": [[r[2] for r in passages(s)] for s in scores]})

    seen = texts.where(calibrates).mapInPandas(measure, "label int, n long, hits array<double>, runs array<double>").toPandas()
    clean = seen[seen["label"] == 0]
    hits, words = np.concatenate([np.zeros(0), *clean["hits"]]), max(int(clean["n"].sum()), 1)
    decay = tail_decay(hits, words)
    runs = np.concatenate([np.zeros(0), *clean["runs"]])
    density = (len(runs) + 0.5) / words * np.exp(decay * (np.min(runs) if len(runs) else 1.0))
    model = ToxicityModel(marked, decay, float(density), 1e-3)
    chances = model.chance(np.array([max(r, default=0.0) for r in seen["runs"]]), seen["n"].to_numpy(float))
    model.even = dividing_chance(chances, seen["label"].to_numpy() == 1)
    return model


def tail_decay(hits: np.ndarray, words: int) -> float:
    """The positive root of mean(exp(decay * score)) = 1 over the words of clean texts."""
    low, high = 0.0, 10.0
    share = 1 - len(hits) / words
    for _ in range(60):
        middle = (low + high) / 2
        mean = share * np.exp(middle * PENALTY) + np.exp(np.minimum(middle * hits, 50)).sum() / words
        low, high = (middle, high) if mean < 1 else (low, middle)
    return max(low, 0.05)


def dividing_chance(chances: np.ndarray, toxic: np.ndarray) -> float:
    """The chance that divides toxic from clean texts with the fewest mistakes, in the middle of the gap there."""
    order = np.argsort(chances, kind="stable")
    ranked = np.log(np.maximum(chances[order], 1e-300))
    mistakes = np.concatenate([[0], np.cumsum(np.where(toxic[order], -1, 1))])
    mistakes[1:-1][ranked[:-1] == ranked[1:]] = len(ranked) + 1  # equal chances are not divided
    cut = int(mistakes.argmin())
    if not 0 < cut < len(ranked):
        return 1e-3
    return float(np.exp((ranked[cut - 1] + ranked[cut]) / 2))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Adds a struct with the document's `score` (0.5 and above: toxic), `n_words` and its toxic `passages`.

    A passage is a maximal run of words that a clean text of that length would hold with a chance below that of
    the dividing line. Null and empty texts have no passages and score low. A column named `into` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.marked)
    law = ToxicityModel({}, model.decay, model.density, model.even)

    @F.pandas_udf(RESULT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        known, rows = word_scores(shared), []
        for text in texts:
            words = (text or "").lower().split()
            runs = passages(np.fromiter(map(known.__getitem__, words), float, len(words)))
            best = max((r[2] for r in runs), default=0.0)
            significant = [r for r in runs if law.chance(np.float64(r[2]), np.float64(len(words))) <= law.even]
            rows.append((float(law.score(np.float64(best), np.float64(len(words)))), len(words), significant))
        return pd.DataFrame(rows, columns=["score", "n_words", "passages"])

    return docs.withColumn(into, judge(F.col(text)))
