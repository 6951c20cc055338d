"""Document quality by a sparse ensemble of readable rules.

Shallow boosted trees over text statistics suggest conditions; every path
from a tree's root becomes a rule, a lasso keeps the few rules that
predict quality together, and these compile into one Spark expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import and_

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import labelled_sample
from reviewlens.session import materialize

# Labelled documents that the rules are learned from, at most.
TRAINING_DOCUMENTS = 12_000

Condition = tuple[str, str, float]


def statistics(text: str = "text") -> dict[str, Column]:
    """Name and expression of every statistic; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: F.regexp_count(body, F.lit(pattern)).cast("double")
    words = F.split(body, r"\s+")
    return {
        "chars": F.length(body).cast("double"),
        "words": F.size(words).cast("double"),
        "distinct_words": F.size(F.array_distinct(words)).cast("double"),
        "lines": count("\n") + 1,
        "capitals": count(r"\p{Lu}"),
        "digits": count(r"\p{Nd}"),
        "sentence_ends": count(r"[.!?](?=\s|$)"),
        "symbols": count(r"[^\p{L}\p{Nd}\s.,;:'\"?!-]"),
        "exclamations": count("!"),
    }


def ratios() -> dict[str, Column]:
    """What the rules test, from the columns of ``statistics``."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1.0))
    return {
        "chars": F.col("chars"), "words": F.col("words"), "lines": F.col("lines"), "word_length": per("chars", "words"),
        "distinct_share": per("distinct_words", "words"), "words_per_line": per("words", "lines"),
        "capital_share": per("capitals", "chars"), "digit_share": per("digits", "chars"),
        "sentence_length": per("words", "sentence_ends"), "symbols_per_word": per("symbols", "words"),
        "exclamations_per_word": per("exclamations", "words"),
    }


def with_ratios(docs: DataFrame, *keep: Column | str, text: str = "text") -> DataFrame:
    """``keep`` and one column per ratio.  The counts are made once a row."""
    counted = docs.select(*keep, F.struct(*[c.alias(n) for n, c in statistics(text).items()]).alias("_counts"))
    names = [c for c in counted.columns if c != "_counts"]
    # A one-element explode keeps the optimizer from repeating the counts in every ratio.
    once = counted.select(*names, F.explode(F.array("_counts")).alias("_c")).select(*names, "_c.*")
    return once.select(*names, F.struct(*[c.alias(n) for n, c in ratios().items()]).alias("stats"))


def tree_rules(text: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Conditions on the way to every node below the root, from a printed tree."""
    rules, path = [], []
    for line in text.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.append(tuple(c for _, c in path))
    return rules


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    tests = [F.col(f"stats.{n}") <= v if sign == "<=" else F.col(f"stats.{n}") > v for n, sign, v in rule]
    return reduce(and_, tests).cast("double")


@dataclass
class RuleEnsemble:
    rules: list[tuple[tuple[Condition, ...], float]]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, over the ``stats`` column."""
        total = reduce(lambda a, b: a + b, [rule_column(r) * w for r, w in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, trees: int = 12, depth: int = 3,
                penalty: float = 5e-4) -> RuleEnsemble:
    """Learn from at most ``limit`` labelled documents outside fold 0 of 5.

    Without labels of both kinds there are no rules, and the score is near 1
    or 0, or one half without any label.  Where no statistic tells the labels
    apart, it is the share of good ones.  Repeated rows count as often as
    they occur, and null texts as empty ones.
    """
    sample = materialize(with_ratios(labelled_sample(docs, labels, "quality", limit), F.col("y").alias("label")).repartition(4))
    count, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < count:
        return RuleEnsemble([], 0.0 if not count else 8.0 if good else -8.0)
    names = list(ratios())
    numbers = sample.select("label", array_to_vector(F.array(*[F.col(f"stats.{n}") for n in names])).alias("features"))
    forest = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, subsamplingRate=0.7).fit(numbers)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree.toDebugString, names)})
    if not rules:  # no statistic tells the labels apart
        return RuleEnsemble([], log(good / (count - good)))
    tested = materialize(sample.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(tested)
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleEnsemble(kept, float(lasso.intercept))
