"""Line-level quality: the field against enumeration, and held-out labels."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from dimlake.llm import line_quality
from dimlake.llm.line_quality import LineField, line_shapes, quality_report, quality_score, train


def test_marginals_equal_those_over_all_labellings():
    field = LineField()
    field.stay = np.array([0.7, 1.9])
    own = np.array([0.4, -2.0, 1.1, 0.3, -0.2])
    total, good = 0.0, np.zeros(len(own))
    for states in product((0, 1), repeat=len(own)):
        weight = np.exp(sum(u for u, s in zip(own, states) if s) + sum(field.stay[a] for a, b in zip(states, states[1:]) if a == b))
        total += weight
        good += weight * np.array(states)
    assert field.marginals(own) == pytest.approx(good / total)
    assert field.marginals(own[:1]) == pytest.approx(1 / (1 + np.exp(-0.4)))


def test_shapes_don_t_depend_on_chunks(monkeypatch):
    texts = ["one two two\n\n$$$ 12 a$$", None, "", "é" * 900 + "\nb", "\n\n"]
    whole = line_shapes(texts)
    monkeypatch.setattr(line_quality, "_CHUNK", 8)
    for a, b in zip(whole, line_shapes(texts)):
        assert (a == b).all()
    assert whole[2].tolist() == [3, 1, 1, 2, 3]
    assert [line_shapes([t])[0].tolist() for t in texts] == [s.tolist() for s in np.split(whole[0], np.cumsum(whole[2])[:-1])]


def test_held_out_documents_get_their_labels(spark, sf):
    found = quality_report(spark, sf).join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert found["score"].between(0, 1).all()
    for label in (0, 1):
        assert (found.loc[found["quality"] == label, "predicted"] == label).mean() > 0.9


def test_odd_texts_get_a_score(spark, odd_docs, no_docs):
    marks = odd_docs.selectExpr("doc_id", "CASE WHEN doc_id < 4 THEN 1 WHEN doc_id < 7 THEN 0 END AS quality")
    assert train(no_docs, marks).scores(["some text", None]).tolist() == [0.5, 0.5]
    for labels in (marks, marks.where("quality = 1")):
        scored = odd_docs.select("text", quality_score(spark, train(odd_docs, labels), odd_docs["text"]).alias("score")).collect()
        assert len(scored) == 9 and all(0 <= r["score"] <= 1 for r in scored)
