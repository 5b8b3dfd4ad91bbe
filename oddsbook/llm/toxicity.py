"""Toxicity scores by weak supervision.

Voters are word beginnings that labelled toxic texts use and clean ones do
not, and a lexicon of insults.  A generative label model estimates from the
voters' agreement how accurate each is and which of them repeat one another.
A linear classifier learns from its posterior labels and scores all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.llm.batches import text_slices

TRAIN_ROWS = 20_000  # most labelled texts that are learned from
VOTERS = 400  # most mined voters
BEGINNINGS = (3, 4, 5, 6, 7, 8)  # letters of a word that a voter may look at
LEAST_TOXIC, LEAST_SHARE = 5, 0.85  # toxic texts a voter fires on; their share of all it fires on
LABEL_ACCURACY = 0.95  # of a given label, which is one more voter

INSULTS = ("idiot", "moron", "stupid", "imbecile", "scum", "worthless", "pathetic", "disgusting", "loser",
           "trash", "clown", "dumbass", "asshole", "bastard", "bitch", "retard", "subhuman", "vermin")
MARKS = ".,;:!?\"'()[]{}<>*#$%&|-_"


def words_of(text: str) -> set[str]:
    return {w.strip(MARKS) for w in set(text.lower().split())}


def held_out(id_col: str):
    """A fifth of all documents, by the checksum of the id, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                   rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents outside the held-out fifth."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1) & ~held_out("id"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(rows))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label"))


def mine_voters(texts: DataFrame) -> list[str]:
    """Word beginnings that occur almost only in toxic texts, most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for part, slice_ in text_slices(batches, text=0):
            for text, label in zip(slice_, part.column(1).to_pylist()):
                (toxic if label else clean).update({w[:n] for w in words_of(text) for n in BEGINNINGS if len(w) >= n})
        seen = list(toxic | clean)
        yield pa.RecordBatch.from_pydict({"voter": pa.array(seen, pa.string()),
                                          "toxic": pa.array([toxic[v] for v in seen], pa.int64()),
                                          "clean": pa.array([clean[v] for v in seen], pa.int64())})

    found = (texts.mapInArrow(count, "voter string, toxic bigint, clean bigint")
             .groupBy("voter").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean"))))
             .orderBy(F.desc("toxic"), "voter").limit(VOTERS))
    return [row.voter for row in found.collect()]


class Votes(dict):
    """Which voters fire on a word, worked out once per distinct word."""

    def __init__(self, voters: list[str], limit: int = 700_000):
        super().__init__()
        self.number = {v: i for i, v in enumerate(voters)}
        self.lexicon, self.limit = len(voters), limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        plain = word.strip(MARKS)
        fired = [self.number[plain[:n]] for n in BEGINNINGS if len(plain) >= n and plain[:n] in self.number]
        if plain.startswith(INSULTS):
            fired.append(self.lexicon)
        if len(self) > self.limit:
            self.clear()
        self[word] = fired = tuple(fired)
        return fired

    def of(self, text: str) -> set[int]:
        return {v for fired in map(self.__getitem__, text.lower().split()) if fired for v in fired}


class LabelModel:
    """Accuracies and dependencies of voters, by expectation maximisation.

    Given the true label, voters are independent but for repetition: a voter
    counts by one over the voters that tend to err or fire along with it.
    Given labels vote too, with a known accuracy: they settle which class is
    which, and the other voters may overrule them.
    """

    def fit(self, votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
        """The chance of label 1 of every text."""
        n = len(votes)
        given = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * labels - 1)
        chance = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
        for _ in range(rounds):
            positive = chance.sum()
            self.prior = (positive + 1) / (n + 2)
            self.fires = np.stack([((1 - chance) @ votes + 0.1) / (n - positive + 1),
                                   (chance @ votes + 0.1) / (positive + 1)])
            rest = votes - np.stack([1 - chance, chance], axis=1) @ self.fires
            scale = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
            alike = np.abs(rest.T @ rest) / np.outer(scale, scale)
            self.share = 1 / np.where(alike > 0.3, alike, 0).sum(axis=1).clip(1)
            chance = self.posterior(votes, given)
        return chance

    def posterior(self, votes: np.ndarray, given: np.ndarray) -> np.ndarray:
        gain = np.log(self.fires[1] / self.fires[0]) * self.share
        loss = np.log((1 - self.fires[1]) / (1 - self.fires[0])) * self.share
        odds = given + np.log(self.prior / (1 - self.prior)) + votes @ gain + (1 - votes) @ loss
        return 1 / (1 + np.exp(-odds.clip(-30, 30)))


def fit_linear(votes: np.ndarray, target: np.ndarray, steps: int = 500, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the bias."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    share = np.where(target > 0.5, 0.5 / max(1, (target > 0.5).sum()), 0.5 / max(1, (target <= 0.5).sum()))
    weights = speed = np.zeros(x.shape[1])
    rate = 4.0 / max(1.0, (share[:, None] * x * x).sum(axis=0).sum())
    for _ in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-x @ weights)) - target)) + penalty * weights
        speed = 0.9 * speed - rate * slope
        weights = weights + speed
    return weights


def fit(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Voters and classifier weights learned from ``(text, label)`` rows."""
    voters = mine_voters(texts)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Votes(voters)
        for part, slice_ in text_slices(batches, text=0):
            fired = pa.array([sorted(table.of(t)) for t in slice_], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([fired, part.column(1)], names=["fired", "label"])

    rows = texts.mapInArrow(vote, "fired array<int>, label int").collect()
    labels = np.array([row.label for row in rows])
    votes = np.zeros((len(rows), len(voters) + 1))
    for i, row in enumerate(rows):
        votes[i, row.fired] = 1
    if not votes.any():
        return voters, np.append(np.full(len(voters) + 1, 4.0), -3.0)  # nothing to learn from: trust the lexicon
    return voters, fit_linear(votes, LabelModel().fit(votes, labels))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``(id, held_out, score, predicted)`` of every document.

    The score is the chance of label 1; ``predicted`` is 1 from 0.5 on.  A
    null or empty text gets the score of a text on which no voter fires.
    Labels that are neither 0 nor 1 are not learned from.
    """
    voters, weights = fit(training_texts(docs, labels, id_col, text_col, label_col, train_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Votes(voters)
        for part, texts in text_slices(batches):
            odds = np.array([weights[-1] + sum(weights[v] for v in table.of(t)) for t in texts])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-odds.clip(-500, 500))))],
                                             names=["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double").select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
