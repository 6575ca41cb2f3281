"""Language ID, packing, archives, licences, leaks and URL filters on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from datetime import datetime

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimlake.llm import language_id, packing
from dimlake.llm.decontamination import find_leaks
from dimlake.llm.language_id import LanguageModels, language_report
from dimlake.llm.licenses import find_licenses
from dimlake.llm.packing import WordTokenizer, best_fit, pack_pieces, token_pieces
from dimlake.llm.url_lists import filter_urls, validity_intervals
from dimlake.llm.warc import read_bundles, write_bundles


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_held_out_languages_are_told_apart(spark, sf):
    truth = spark.read.parquet(f"{sf}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = language_report(spark, sf).where("held_out").join(truth, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    assert found["score"].between(0, 1).all() and found["accepted"].mean() > 0.99


def test_text_in_no_known_language_is_rejected(spark, odd_docs, no_docs):
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choice("the of and river house walks under green".split()) for _ in range(60)), "en") for i in range(80)]
    models = language_id.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert models.predict("the green river and the house")[0::2] == ("en", True)
    assert models.predict("Привет, как твои дела сегодня? " * 5)[2] is False
    assert models.predict(None) == models.predict("12 !") == ("und", 0.0, False)
    assert isinstance(language_id.train(odd_docs), LanguageModels)
    assert language_id.train(no_docs).predict("some text") == ("und", 0.0, True)


def test_one_wrong_label_does_not_switch_rejection_off(spark):
    rng = random.Random(1)
    # Made-up texts; one Russian text is labelled English.
    texts = [(i, " ".join(rng.choice("the of and river house walks under green".split()) for _ in range(60)), "en") for i in range(400)]
    held = spark.createDataFrame([(f"Привет как дела {i} " * 30,) for i in range(40)], "t string").where("pmod(hash(t), 10) = 0").first()[0]
    models = language_id.train(spark.createDataFrame([*texts, (999, held, "en")], "doc_id long, text string, lang string"))
    assert models.predict("the green river and the house " * 5)[0::2] == ("en", True)
    assert models.predict("Καλημέρα σας πώς είστε σήμερα " * 5)[2] is False


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark, odd_docs, no_docs):
    path = tokenizer_file()
    pieces = token_pieces(odd_docs, path, 64)
    packed = pack_pieces(pieces, 64).toPandas()
    encode = Tokenizer.from_file(path).encode
    for doc, text in {(r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"] in (1, 3, 5, 7)}:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = packed[packed["doc_id"] == doc].sort_values("piece")
        expected = [(at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for at in range(0, len(ids), 64)]
        assert list(own[["start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected
    ordered = packed.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]
    assert (before == ordered["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    assert pack_pieces(token_pieces(no_docs, path, 64), 64).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_word_ids_equal_text_ids(name):
    texts = ["ΟΔΟΣ, İs ß. éa", "don't I'LL <|endoftext|>x", "a\x0bb\tc\r\nd\x1ce ª ǅ", "x.. y,. ,", "", "Ab ab AB. ab,"]
    expected = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)]
    for keep in (3, 1000):
        assert list(WordTokenizer(tokenizer_file(name), keep)(texts)) == expected


def test_bins_that_never_merge_stay_where_they_are(spark, monkeypatch):
    rounds = []
    stored = packing.stored
    monkeypatch.setattr(packing, "stored", lambda df, label: rounds.append(label) or stored(df, label))
    pieces = spark.range(2000).selectExpr("id AS doc_id", "0 AS piece", "CAST(1100 + id % 7 AS bigint) AS length")
    packed = pack_pieces(pieces, 2048, block=100)
    assert packed.select("sequence_id").distinct().count() == packed.count() == 2000
    assert rounds.count("bins") <= 3
    # Small pieces still fill them up.
    rounds.clear()
    more = pieces.union(spark.range(2000, 4000).selectExpr("id", "0", "CAST(940 AS bigint)"))
    sequences = pack_pieces(more, 2048, block=100).groupBy("sequence_id").sum("length").count()
    assert sequences <= 1.01 * 2000 and rounds.count("bins") <= 8


def test_best_fit_fills_the_fullest_bin():
    assert best_fit(np.array([5, 6, 4, 3, 2]), 10) == [[1, 2], [0, 3, 4]]


def test_archives_round_trip(spark, scratch):
    big, other = "é" * 700, "x" * 1000
    html = {1: big, 2: big, 3: other, 4: "small", 5: "small", 6: None, 7: other + "y", 9: big}
    pages = spark.createDataFrame([(i, f"http://a.example/{i} b", h) for i, h in html.items()], "page_id long, url string, html string")
    index = write_bundles(pages.repartition(2), scratch, "2024-01-01T00:00:00Z", frame_bytes=1500)
    found = {r["page_id"]: r for r in read_bundles(index, scratch, with_payload=True).collect()}
    assert found.keys() == html.keys()
    for page, text in html.items():
        data, record = (text or "").encode(), found[page]
        assert (record["payload_bytes"], record["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert record["refers_to"] == (9 if page in (1, 2) else None)
        assert record["payload"] == (None if page in (1, 2) else data)
    assert [r["page_id"] for r in read_bundles(index.where("page_id = 3"), scratch).collect()] == [3]
    assert write_bundles(pages.where("false"), scratch, "2024-01-01T00:00:00Z").count() == 0


def test_archived_pages_with_repeated_ids_stay_apart(spark, scratch):
    big, other = "a" * 2000, "b" * 2000
    rows = [(1, big), (1, other), (2, big), (1, big), (None, big), (None, "c"), (3, other)]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in rows], "page_id long, url string, html string, original string")
    found = read_bundles(write_bundles(pages, scratch, "2024-01-01T00:00:00Z"), scratch).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["refers_to"]) for r in found if r["refers_to"]) == [
        (1, 2000, 2), (1, 2000, 2), (1, 2000, 3)
    ]
    assert len(found) == len(rows)


def test_license_notices_are_found_and_confirmed(spark, odd_docs, no_docs):
    texts = [
        (1, "Some prose.\nReleased under the MIT License.\nMore prose."),
        (2, "He took his driving test and got a license in version two of the car."),
        (3, "This work is licensed under the GNU General Public License, version 2."),
        (4, None),
    ]
    found = find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"], r["family"]) for r in found} == {(1, 1, "mit"), (3, 0, "gpl")}
    assert find_licenses(odd_docs).count() == find_licenses(no_docs).count() == 0


def test_other_wordings_of_notices_are_found(spark):
    # Made-up lines for the test; none is among the notices that the classifier learns.
    notices = {
        "Made available under the Eclipse Public License v2.0": "epl",
        "This package is distributed under the ISC licence.": "isc",
        "Licensed under the EUPL": "eupl",
        "// SPDX-License-Identifier: MIT": "mit",
        "You may use it under the terms of the MIT licence": "mit",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED': "mit",
        "Our code is released under BSD-2-Clause": "bsd",
        "Published under the Mozilla Public License": "mpl",
        "Pictures can be used under CC BY-SA 4.0": "cc-by-sa",
    }
    others = [
        "Licensed under the Harbour License.",
        "SPDX-License-Identifier: Harbour",
        "He renewed his driving license under the old terms.",
        "The public library is free for all.",
        "Permission to use the hall was granted by the mayor without a fee.",
        "The terms of the contract were released under pressure.",
    ]
    prose = [f"The {i % 37}th boat left harbour{i % 41} with crates of fruit{i % 53} aboard." for i in range(200)]
    texts = list(enumerate([*notices, *others, *prose]))
    found = find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {texts[r["doc_id"]][1]: r["family"] for r in found} == notices


def test_a_notice_that_many_documents_carry_is_found_in_each(spark):
    # Made-up prose for the test.
    lines = [f"The {i % 37}th boat left harbour{i % 41} with crates of fruit{i % 53} aboard." for i in range(600)]
    texts = [(i, line + "\nReleased under the MIT License." * (i % 3 == 0)) for i, line in enumerate(lines)]
    found = find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["family"]) for r in found) == [(i, 1, "mit") for i in range(0, 600, 3)]


def test_questions_with_new_numbers_leak(spark, odd_docs, no_docs):
    ask = "{} has {} apples and buys {} of pears while the farmer sells {} plums near the old mill to {} today"
    items = spark.createDataFrame([(1, ask.format("Tom", 5, "3 kg", 5, "Tom")), (2, None), (3, "too short")], "item_id long, text string")
    docs = [
        (1, "He said: " + ask.format("Tom", 5, "3 kg", 5, "Tom") + ". Fine."),
        (2, "Well, " + ask.format("Jim", 7, "40 lb", 7, "Jim")),
        (3, "Well, " + ask.format("Jim", 7, "40 lb", 8, "Bob")),
        (4, "The farmer sells plums."),
        (5, None),
    ]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1)]
    blocks = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items, block=5).collect()
    assert sorted(blocks) == sorted(found)
    assert find_leaks(odd_docs, items).count() == find_leaks(no_docs, items).count() == 0
    assert find_leaks(odd_docs, items.where("false")).count() == 0


def test_questions_with_names_at_sentence_starts_leak(spark):
    # Made-up questions for the test.
    ask = "{0} has 5 apples. {0} gives 2 of them to {1}. How many apples does {0} have now?"
    items = spark.createDataFrame([(1, ask.format("Tom", "Anna"))], "item_id long, text string")
    docs = [
        (1, ask.format("Ben", "Mia")),
        (2, "Solve this: " + ask.format("Tom", "Anna").lower()),
        (3, ask.format("Tom", "Anna").upper()),
        (4, "Ben has 5 apples. Jim gives 2 of them to Mia. How many apples does Bob have now?"),
        (5, "Ben has apples. How many apples does Mia have now?"),
    ]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {r["doc_id"]: r["similarity"] for r in found} == {1: 1.0, 2: 1.0, 3: 1.0}


def test_short_questions_and_sums_leak_word_for_word(spark):
    # Made-up questions for the test.
    asked = ["What is 15 * 23 + 7 - 4?", "Calculate 12.5 / 4 + 3.", "?!"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    docs = [
        (1, f"Now then. {asked[0]} Write it down."),
        (2, f"First {asked[1].lower()} Then rest."),
        (3, "What is 15 * 24 + 7 - 4? Calculate 12.5 / 5 + 3. ?!"),
    ]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["similarity"]) for r in found) == [(1, 0, 1.0), (2, 1, 1.0)]


def test_short_items_don_t_match_running_text(spark):
    # Made-up items for the test.
    asked = ["Paris", "42", "Name the capital.", "Is it so", "What is 15 * 23 + 7 - 4?"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    docs = [
        (1, "We went to Paris last spring. The bus number 42 was late. Paris. 42!"),
        (2, "They name the capital after her. And is it so bad?"),
        (3, "First question.\n name the Capital\nSecond."),
        (4, "Tell me! What is 15 * 23 + 7 - 4? I forgot."),
    ]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(3, 2), (4, 4)]


def test_numbers_in_words_and_other_units_leak(spark):
    # Made-up questions for the test.
    asked = [
        "A runner covers 5 kilometers in thirty minutes on a flat road. How fast does the runner go?",
        "A cake needs five eggs and 200 grams of sugar for the guests who come to the party.",
        "The shop sold twenty-five red lamps and ninety blue ones before the doors were closed.",
    ]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    docs = [
        (1, "A runner covers 8 miles in forty minutes on a flat road. How fast does the runner go?"),
        (2, "Well: a cake needs seven eggs and 300 grams of sugar for the guests who come to the party."),
        (3, "The shop sold 17 red lamps and sixty two blue ones before the doors were closed."),
        (4, "The runner covers his lamp with sugar, and the guests who come to the shop go on a flat road."),
    ]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 0), (2, 1), (3, 2)]


def test_captures_meet_the_lists_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [
        ("ads", "Shop.example.", "add", day(5)), ("ads", "shop.example", "add", day(7)),
        ("ads", "shop.example", "remove", day(10)), ("ads", "shop.example", "add", day(20)),
        ("bad", "www.shop.example", "add", day(8)), ("bad", None, "add", day(1)), ("bad", "x.example", "add", None),
        ("bad", "y.example", "add", day(3)), ("bad", "y.example", "remove", day(3)),
    ]
    lists = spark.createDataFrame(entries, "list string, domain string, action string, at timestamp")
    assert validity_intervals(lists).count() == 3
    urls = {
        1: ("https://www.shop.example:80/a", 4), 2: ("https://u@WWW.shop.example/a", 9), 3: ("http://shop.example", 10),
        4: ("http://shop.example?x", 25), 5: ("http://myshop.example/", 9), 6: (None, 9), 7: ("http://shop.example/", None), 8: ("http://y.example/", 4),
    }
    rows = [(i, u, d and day(d), "mine") for i, (u, d) in urls.items()]
    captures = spark.createDataFrame(rows + rows[:2], "page_id long, url string, fetched_at timestamp, domain string")
    found = [(r["page_id"], [tuple(b) for b in r["blocked_by"]]) for r in filter_urls(captures, lists).collect()]
    both = [("ads", "shop.example"), ("bad", "www.shop.example")]
    assert len(found) == 10 and found.count((2, both)) == 2
    assert {page for page, by in found if by} == {2, 4}
    assert filter_urls(captures.where("false"), lists).count() == 0
