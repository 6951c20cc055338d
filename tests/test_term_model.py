"""The table-backed classifier against MLlib on the same features.  The texts are made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from reviewlens.plans import term_model


def _texts(seed, count):
    rnd = random.Random(seed)
    for i in range(count):
        label = rnd.choice("1122345")
        words = {f"w{int(rnd.triangular(0, 60, 12 * int(label)))}" for _ in range(rnd.randrange(1, 12))}
        yield i, label, sorted(words)


def _mllib(spark, rows, asked, c):
    """Probabilities of MLlib's solution on dense TF-IDF vectors."""
    words = sorted({w for _, _, ws in rows for w in ws})
    labels = sorted({label for _, label, _ in rows})
    idf = np.array([np.log((1 + len(rows)) / (1 + sum(w in ws for _, _, ws in rows))) + 1 for w in words])

    def vector(ws):
        x = idf * np.isin(words, ws)
        return Vectors.dense(x / (np.linalg.norm(x) or 1))

    size = {n: sum(label == n for _, label, _ in rows) for n in labels}
    data = [(float(labels.index(n)), len(rows) / len(labels) / size[n], vector(ws)) for _, n, ws in rows]
    model = LogisticRegression(weightCol="weight", family="multinomial", regParam=1 / (c * len(rows)), standardization=False, maxIter=300, tol=1e-10)
    model = model.fit(spark.createDataFrame(data, ["label", "weight", "features"]))
    return {i: model.predictProbability(vector(ws)).toArray() for i, _, ws in asked}


@pytest.mark.parametrize("sample", [20_000, 30])
def test_probabilities_equal_those_of_mllib(spark, monkeypatch, sample):
    monkeypatch.setattr(term_model, "SAMPLE_TEXTS", sample)
    monkeypatch.setattr(term_model, "LOSS_GAP", 1e-3)
    rows = list(_texts(1, 150))
    asked = list(_texts(2, 60)) + [(900, None, []), (901, None, ["unseen"])]
    schema = "text_id bigint, label string, terms array<string>"
    model = term_model.fit_term_classifier(spark.createDataFrame(rows, schema))
    want = _mllib(spark, rows, asked, 3.75)
    scored = model.transform(spark.createDataFrame(asked, schema)).select("text_id", vector_to_array("probability").alias("p"), "predicted_label").collect()
    assert len(scored) == len(asked)
    for r in scored:
        assert np.abs(np.array(r.p) - want[r.text_id]).max() < 0.02
        assert r.p[model.labels.index(r.predicted_label)] == max(r.p)
    assert sample > len(rows) or len(model.history) > 5


def test_one_label_is_always_predicted(spark):
    rows = spark.createDataFrame([(1, "4", ["a"]), (2, "4", ["b"])], "text_id bigint, label string, terms array<string>")
    model = term_model.fit_term_classifier(rows)
    assert {r.predicted_label for r in model.transform(rows).collect()} == {"4"}


def test_rows_of_texts_are_not_sent_whole_to_every_task(spark, monkeypatch):
    """Such rows would pass through the driver in each iteration, and grow with the texts."""
    plans, staged = [], term_model.staged
    texts = spark.createDataFrame([(i, i % 2, 1.0) for i in range(20)], "text_id bigint, y int, weight double")
    found = spark.createDataFrame([(i, f"w{i % 5}", 1.0) for i in range(20)], "text_id bigint, term string, idf double")
    descent = term_model._Descent(texts, found, 2, 0.1)
    columns = [*descent.w, *descent.d, *descent.g]
    table = staged(spark.createDataFrame([(f"w{i}", 1.0, *[0.0] * 6) for i in range(5)], ["term", "idf", *columns]))
    monkeypatch.setattr(term_model, "staged", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or staged(df))
    descent._gradient(descent._margins(descent.texts, table, descent.w, descent.z, np.zeros(2)), table)
    descent.features.unpersist()
    assert len(plans) == 2
    assert not re.findall(r"BroadcastHashJoin \[(?:text_id|_id)#.*", "".join(plans))


def test_coefficients_are_not_sent_whole_to_every_task(spark, monkeypatch):
    """They would pass through the driver in each iteration.  Rows of a text may repeat."""
    plans, staged = [], term_model.staged
    texts = spark.createDataFrame([(1, 0, 1.0), (2, 1, 3.0), (2, 1, 3.0)], "text_id bigint, y int, weight double")
    found = spark.createDataFrame([(1, "a", 3.0), (1, "b", 4.0), (2, "b", 2.0)], "text_id bigint, term string, idf double")
    descent = term_model._Descent(texts, found, 2, 0.0)
    columns = [*descent.w, *descent.d, *descent.g]
    table = staged(spark.createDataFrame([("a", 3.0, 1.0, *[0.0] * 5), ("b", 2.0, 0.0, 1.0, *[0.0] * 4)], ["term", "idf", *columns]))
    monkeypatch.setattr(term_model, "staged", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or staged(df))
    margins = descent._margins(descent.texts, table, descent.w, descent.z, np.zeros(2))
    gradient, _ = descent._gradient(margins, table)
    assert "Broadcast" not in "".join(plans)
    assert {(r.text_id, round(r.z0, 9), round(r.z1, 9)) for r in margins.collect()} == {(1, 0.6, 0.8), (2, 0.0, 1.0)}
    first = 1 / 7 * (np.exp(-0.2) / (1 + np.exp(-0.2)) - 1)
    second = 2 * 3 / 7 / (1 + np.e)
    assert {r.term: r.g0 for r in gradient.collect()} == pytest.approx({"a": 0.6 * first, "b": 0.8 * first + second})
    descent.features.unpersist()
