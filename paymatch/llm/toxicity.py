"""Toxicity scores learned by weak supervision.

Many weak voters look at a document: words and word beginnings of a lexicon, a few patterns,
and the label that a person gave it.  A generative model estimates how often each voter is
right and which voters say the same thing, without taking any of them for the truth.  Its
posterior labels train a linear classifier on the same signals, which scores every document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Common English insults: voters even where no labelled document holds them.
LEXICON = ("bastard", "clown", "coward", "cretin", "degenerate", "disgusting", "dumb", "filth", "fool",
           "freak", "garbage", "idiot", "idiotic", "imbecile", "jerk", "liar", "loser", "lunatic", "moron",
           "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless")
#: Patterns that often go with abuse.
PATTERNS = {
    "wish": re.compile(r"\b(?:shut up|go to hell|drop dead|get lost|hate you)\b", re.I),
    "address": re.compile(r"\byou(?:'re| are)? (?:an?|such an?|nothing but) \w+", re.I),
    "shout": re.compile(r"!{3,}"),
}
#: Labelled rows that a model is fitted on at most, and voters it may have.
SAMPLE_ROWS, MAX_VOTERS = 10_000, 512
#: Word beginnings of these lengths may be voters: they catch inflected and joined words.
PREFIXES = (4, 5, 6)
#: Likelihood ratio from which a term is more than chance, and documents that must hold it.
MIN_EVIDENCE, MIN_SUPPORT = 15.0, 3

_WORD = re.compile(r"\w+")


def word_terms(word: str) -> list[str]:
    """Lexicon terms that a lower-cased word stands for: itself and its beginnings."""
    return ["=" + word[:40], *(word[:n] for n in PREFIXES if n < len(word))]


def _patterns(text: str) -> list[str]:
    return ["~" + name for name, pattern in PATTERNS.items() if pattern.search(text)]


@dataclass
class ToxicityModel:
    """Weights of voters; a document's score is the logistic function of their sum."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: pd.Series) -> pd.Series:
        """Score of each text, 0 to 1; null counts as empty."""
        known: dict[str, tuple[str, ...]] = {}
        totals = np.full(len(texts), self.bias)
        for row, text in enumerate(texts):
            if not text:
                continue
            terms = set(_patterns(text))
            for word in set(_WORD.findall(text.lower())):
                found = known.get(word)
                if found is None:
                    if len(known) > 500_000:
                        known.clear()
                    found = known[word] = tuple(t for t in word_terms(word) if t in self.weights)
                terms.update(found)
            totals[row] += sum(self.weights.get(t, 0.0) for t in sorted(terms))
        return pd.Series(1 / (1 + np.exp(-np.clip(totals, -500, 500))))


def label_model(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of the positive class for each row of ``votes`` (rows x voters, 0 or 1).

    The last voter is the one to start from.  Each voter has a rate of positive votes for
    either class, found by expectation-maximisation.  Voters that agree beyond what the class
    explains are correlated; a voter among k alike counts 1/k.  Also gives those weights.
    """
    posterior = np.clip(votes[:, -1].astype(float), 0.05, 0.95)
    weights = np.ones(votes.shape[1])
    for step in range(rounds):
        total = np.array([1 - posterior, posterior]).sum(1)
        rates = np.array([(1 - posterior) @ votes, posterior @ votes])
        rates = np.clip((rates + 0.1) / (total[:, None] + 1), 1e-4, 1 - 1e-4)
        if step % 10 == 1:
            rest = votes - np.outer(1 - posterior, rates[0]) - np.outer(posterior, rates[1])
            spread = np.sqrt(np.square(rest).sum(0)) + 1e-9
            alike = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
            weights = 1 / np.where(alike > 0.3, alike, 0).sum(0).clip(1)
        ratio = votes @ (weights * np.log(rates[1] / rates[0]))
        ratio += (1 - votes) @ (weights * np.log((1 - rates[1]) / (1 - rates[0])))
        updated = 1 / (1 + np.exp(-np.clip(ratio + np.log(total[1] / total[0]), -50, 50)))
        done = np.abs(updated - posterior).max() < 1e-4
        posterior = updated
        if done and step > 11:
            break
    return posterior, weights


def fit_linear(votes: np.ndarray, target: np.ndarray, rounds: int = 300, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by accelerated gradient steps."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    decay = np.append(np.full(votes.shape[1], penalty), 0.0)
    rate = 1 / (0.25 * np.linalg.norm(x, 2) ** 2 + penalty)
    weights = previous = np.zeros(x.shape[1])
    for step in range(rounds):
        ahead = weights + step / (step + 3) * (weights - previous)
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - target) + decay * ahead
        previous, weights = weights, ahead - rate * slope
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic).

    At most about ``sample_rows`` labelled rows are used, chosen by a hash of doc_id.  Null
    labels and ids are left out.  Without labelled rows the built-in lexicon decides.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                for term in {t for w in set(_WORD.findall((text or "").lower())) for t in word_terms(w)}:
                    counts[term][int(toxic == 1)] += 1
        yield pd.DataFrame([(t, a, b) for t, (a, b) in counts.items()], columns=["term", "clean", "toxic"])

    totals = rows.groupBy((F.col("toxic") == 1).alias("toxic")).count().collect()
    n_toxic, n_clean = (sum(r["count"] for r in totals if r["toxic"] == t) for t in (True, False))
    rate = (F.col("toxic") + F.col("clean")) / float(max(1, n_toxic + n_clean))

    def surplus(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    evidence = 2 * (surplus(F.col("toxic"), rate * n_toxic) + surplus(F.col("clean"), rate * n_clean))
    terms = [r["term"] for r in (
        rows.mapInPandas(count_terms, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= MIN_SUPPORT) & (F.col("toxic") > rate * n_toxic) & (evidence >= MIN_EVIDENCE))
        .orderBy(evidence.desc(), "term").limit(MAX_VOTERS).collect())]
    voters = list(dict.fromkeys([*terms, *("=" + w for w in LEXICON), *("~" + p for p in PATTERNS)]))
    places = {v: i for i, v in enumerate(voters)}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({places[t] for t in [*_patterns(text or ""), *(
                t for w in set(_WORD.findall((text or "").lower())) for t in word_terms(w))] if t in places})
                for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "votes": found})

    ballots = rows.mapInPandas(vote, "doc_id long, toxic int, votes array<int>").toPandas().sort_values("doc_id")
    votes = np.zeros((len(ballots), len(voters) + 1))
    for row, found in enumerate(ballots["votes"]):
        votes[row, list(found)] = 1
    votes[:, -1] = ballots["toxic"] == 1
    if not len(votes) or not 0 < votes[:, -1].sum() < len(votes):
        return ToxicityModel({"=" + w: 2.0 for w in LEXICON}, -3.0)
    posterior, _ = label_model(votes)
    weights, bias = fit_linear(votes[:, :-1], posterior)
    return ToxicityModel(dict(zip(voters, weights.tolist(), strict=True)), bias)


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each document's score as ``column``; every row and other column stays."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield sent.value.scores(texts)

    return docs.withColumn(column, scored("text"))
