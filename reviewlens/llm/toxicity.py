"""Toxicity scores by weak supervision.

Many small voters each fire or stay silent on a document: words and word
beginnings that toxic documents favour, and patterns of abuse such as insults
at a reader or masked letters.  A generative model estimates how often every
voter fires in toxic and in clean documents and how strongly voters repeat one
another, and gives each document a posterior label from its votes alone.  A
linear classifier trained on those posteriors scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import labelled_sample
from reviewlens.session import materialize

# Labelled documents that voters and weights are learned from, at most.
TRAINING_DOCUMENTS = 12_000
VOTERS = 600
# Abusive words that vote whether or not the labelled documents have them.
INSULTS = ["dumb", "idiot", "idiotic", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "vermin", "worthless"]
STEM_LETTERS = (4, 5, 6)

_INSULT = rf"\b(?:{'|'.join(INSULTS)})s?\b"
_INSULT_WORDS = {*INSULTS, *(f"{w}s" for w in INSULTS)}
# Looked for in lower-case texts that hold an insult.
INSULT_PATTERNS = {
    "/insulted reader": re.compile(rf"\b(?:you|your|you're|u)\b(?:\W+\w+){{0,3}}?\W+{_INSULT}"),
    "/insults in a row": re.compile(rf"{_INSULT}(?:\W+\w+){{0,4}}?\W+{_INSULT}"),
}
# Each begins with a character that few places of a text have, so that the search skips the rest.
FORM_PATTERNS = {
    "/masked letters": re.compile(r"[*@$#](?<=[^\W\d_].)[*@$#]{0,4}[^\W\d_]"),
    "/letters apart": re.compile(r"[ .*-](?<=\b[^\W\d_].)[^\W\d_]\b(?:[ .*-][^\W\d_]\b){2}"),
    "/shouted words": re.compile(r"[A-Z](?<=\b.)[A-Z]{2,19}\b\W{1,5}(?:\b[A-Z]{3,20}\b\W{1,5}){3}"),
    "/exclamations": re.compile(r"!!"),
}
PATTERNS = [*INSULT_PATTERNS, *FORM_PATTERNS]

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Voters:
    """Words, word beginnings written ``abcd*`` and the ``PATTERNS``; ``x+`` fires when ``x`` occurs twice."""

    names: list[str]

    def __post_init__(self):
        self.words = {n: n for n in self.names if n[-1] not in "*+" and n not in PATTERNS}
        self.stems = {k: {n[:-1]: n for n in self.names if n[-1] == "*" and len(n) == k + 1} for k in STEM_LETTERS}
        self.known = set(self.names)

    def fired(self, text: str | None) -> list[str]:
        text = text or ""
        lower = text.lower()
        words = _WORD.findall(lower)
        counts = Counter(map(self.words.get, words))
        for k, stems in self.stems.items():
            if stems:
                counts.update(map(stems.get, [w[:k] for w in words]))
        counts.pop(None, None)
        repeated = [f"{n}+" for n, c in counts.items() if c > 1 and f"{n}+" in self.known]
        patterns = [n for n, pattern in FORM_PATTERNS.items() if pattern.search(text)]
        if not _INSULT_WORDS.isdisjoint(words):
            patterns += [n for n, pattern in INSULT_PATTERNS.items() if pattern.search(lower)]
        return [*counts, *repeated, *patterns]


def find_voters(sample: DataFrame, limit: int = VOTERS) -> Voters:
    """The words and beginnings that lean most towards toxic documents, with all patterns."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = [F.transform(F.filter(words, lambda w, k=k: F.length(w) >= k), lambda w, k=k: F.concat(F.left(w, F.lit(k)), F.lit("*"))) for k in STEM_LETTERS]
    terms = F.explode(F.array_distinct(F.concat(words, *stems)))
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    if not toxic or toxic == total:
        return Voters(sorted([*INSULTS, *PATTERNS]))
    counts = sample.select("y", terms.alias("term")).where("term != ''").groupBy("term").agg(F.sum("y").alias("bad"), F.count("*").alias("n"))
    # Difference of the two shares, in standard errors.
    share = F.col("n") / total
    lean = (F.col("bad") / toxic - (F.col("n") - F.col("bad")) / (total - toxic)) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / (total - toxic)) + 1e-9)
    best = counts.where("bad >= 3").withColumn("lean", lean).where("lean > 4").orderBy(F.desc("lean"), "term").limit(limit)
    names = {r[0] for r in best.collect()} | set(INSULTS)
    return Voters(sorted(names | {f"{n}+" for n in names} | set(PATTERNS)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, marks: np.ndarray, steps: int = 25) -> np.ndarray:
    """Posterior probability of toxic for each row of a 0/1 vote matrix.

    The marks tell how often each voter fires in either class, how voters
    correlate within the classes, and how much evidence makes a row toxic.
    The posterior comes from the row's votes alone, so a wrong mark doesn't
    decide it.  A voter's evidence is divided by the summed squares of its
    correlations with all voters, so voters that say the same thing count
    once.  A silent voter says nothing: abuse in one language is silent in
    the words of every other.
    """
    votes, toxic = votes.astype(np.float32), marks > 0
    classes = [~toxic, toxic]
    clean_rate, toxic_rate = [(votes[c].sum(axis=0) + 0.05) / (c.sum() + 0.1) for c in classes]
    rest = votes - np.where(toxic[:, None], toxic_rate, clean_rate).astype(np.float32)
    spread = np.sqrt((rest**2).mean(axis=0)) + 1e-3
    correlation = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
    own = 1 / np.maximum(1, (correlation**2).sum(axis=0))
    evidence = np.stack([votes @ (np.log(toxic_rate / clean_rate) * own), np.ones(len(votes))], axis=1)
    scale = np.zeros(2)  # of the evidence, and the class balance: a logistic fit by Newton's steps
    for _ in range(steps):
        p = _sigmoid(evidence @ scale)
        slope = evidence.T @ (toxic - p) - 1e-3 * scale
        scale = scale + np.linalg.solve((evidence * (p * (1 - p))[:, None]).T @ evidence + 1e-3 * np.eye(2), slope)
    return _sigmoid(evidence @ scale)


@dataclass
class ToxicityModel:
    voters: Voters
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        total = self.intercept + sum(self.weights.get(n, 0.0) for n in self.voters.fired(text))
        return float(_sigmoid(total))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``limit`` marked documents outside fold 0 of 5.

    Without both toxic and clean marks, as in an empty table, the insults
    alone decide.  Repeated rows count as often as they occur, null texts as
    empty ones, and columns other than doc_id, text and toxic are not read.
    """
    sample = materialize(labelled_sample(docs, labels, "toxic", limit))
    voters = find_voters(sample)
    names = voters.names

    @F.pandas_udf("array<string>")
    def fired(texts: pd.Series) -> pd.Series:
        return texts.map(voters.fired)

    votes = materialize(sample.select("doc_id", "y", fired("text").alias("fired")).repartition(4))
    rows = votes.select("doc_id", "y", "fired").toPandas()  # bounded by ``limit``
    if rows["y"].nunique() < 2:
        return ToxicityModel(voters, {n: 4.0 for n in INSULTS}, -2.0)
    column = {n: i for i, n in enumerate(names)}
    matrix = np.zeros((len(rows), len(names)), dtype=bool)
    for i, found in enumerate(rows["fired"]):
        matrix[i, [column[n] for n in found]] = True
    posterior = dict(zip(rows["doc_id"], label_model(matrix, rows["y"].to_numpy()).tolist()))

    @F.pandas_udf("double")
    def toxic(ids: pd.Series) -> pd.Series:
        return ids.map(posterior)

    # A document stands once for each class, weighted by its posterior.
    side = lambda label, weight: F.struct(F.lit(label).alias("label"), weight.alias("weight"))
    soft = votes.withColumn("p", toxic("doc_id"))
    soft = soft.select("fired", F.explode(F.array(side(1.0, F.col("p")), side(0.0, 1 - F.col("p")))).alias("side")).select("fired", "side.*")
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="fired", outputCol="features")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, elasticNetParam=0.2, standardization=False, maxIter=100).fit(
        vectors.setBinary(True).transform(soft)
    )
    weights = {n: float(w) for n, w in zip(names, fitted.coefficients.toArray()) if w}
    # Insults that no labelled document has weigh as much as the others usually do.
    seen = matrix.any(axis=0)
    usual = np.median([weights.get(n, 0.0) for n in INSULTS if seen[column[n]]] or [-fitted.intercept])
    weights |= {n: float(usual) for n in INSULTS if not seen[column[n]]}
    return ToxicityModel(voters, weights, float(fitted.intercept))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the base rate."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score, na_action=None).astype("float64")

    return score(text)
