"""Which documents each pipeline stage keeps."""

from __future__ import annotations

import random

import corpus_pipeline
from dimlake.llm.common import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_only_what_they_look_for(spark, scratch):
    rng = random.Random(4)
    # Made-up prose, a made-up benchmark, and one text in another script.
    question = "A farmer sells 12 plums and nine pears near the old mill. How many pieces of fruit does the farmer sell?"
    shared = "This very line stands in several of the documents here"
    last = "We went to Paris. The bus number 42 was late."
    words = f"{question} {shared} {last} the green river runs under old houses and walks by night".lower().split()
    prose = lambda: " ".join(rng.choice(words) for _ in range(80))
    texts = {i: prose() for i in range(120)}
    texts |= {200: "Καλημέρα σας πώς είστε σήμερα " * 20, 201: texts[5].replace(" ", "  ", 1), 202: f"{prose()}\n{question}", 203: None}
    texts |= {204: f"{shared}\n{prose()}", 205: f"{shared}\n{prose()} {last}"}
    rows = [(i, t, "en" if i < 120 else None, "web", 0) for i, t in texts.items()]
    items = [(1, question), (2, "Paris"), (3, "42")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.createDataFrame(rows, COLUMNS), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, scratch), "stage")
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()} if name != "packing" else None
        assert name == "packing" or docs.columns == columns
    everyone = set(texts)
    assert everyone - set(kept["language ID"]) == {200, 203}
    assert set(kept["line dedup"]) == everyone - {200, 203}
    assert shared in kept["line dedup"][204] and shared not in kept["line dedup"][205]
    assert everyone - set(kept["near-dedup"]) == {200, 201, 203}
    assert everyone - set(kept["decontamination"]) == {200, 201, 202, 203}
    assert {r["doc_id"] for r in docs.collect()} == set(kept["decontamination"])
