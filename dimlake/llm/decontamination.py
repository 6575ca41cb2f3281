"""Benchmark questions that leaked into documents, with other numbers or names as well."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import documents, stored
from dimlake.sources.tables import read_table

NUMBER, UNIT, NAME = "_n_", "_u_", "_p_"
# Marks before capitalised words inside a sentence and at its start.
INSIDE, OPENING = "_i_", "_o_"
UNITS = (
    "km|cm|mm|m|(?:kilo|centi|milli)?met(?:er|re)s?|miles|mile|yards|yard|feet|foot|ft|inches|inch|"
    "kg|mg|g|(?:kilo|milli)?grams?|lbs|lb|pounds|pound|ounces|ounce|oz|tons|ton|tonnes|tonne|"
    "l|ml|(?:milli)?lit(?:er|re)s?|gallons|gallon|pints|pint|cups|cup|"
    "seconds|second|minutes|minute|hours|hour|days|day|weeks|week|months|month|years|year|"
    "dollars|dollar|cents|cent|euros|euro|percent|degrees|kmh|mph|watts|volts"
)
_WORD = r"\p{L}\p{N}_"
# Numbers in words; tens and ones, joined by "_", count as one number.
_ONES = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
_TENS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
_TEENS = ["ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen"]
_SPOKEN = [*_ONES, *_TEENS, *_TENS, *[f"{t}_{o}" for t in _TENS for o in _ONES], "hundred", "thousand", "million"]


def _prepared(text: Column) -> Column:
    """``text`` with every number as one word, its unit apart."""
    text = F.coalesce(text, F.lit(""))
    joined = F.regexp_replace(text, r"(\d)[.,:/](?=\d)", "$1_")
    apart = F.regexp_replace(joined, rf"(\d)(?=(?:{UNITS})(?![{_WORD}]))", "$1 ")
    # Most texts have no digit, which is found out faster than it is replaced.
    numbers = F.when(text.rlike(r"\d"), apart).otherwise(text)
    return F.regexp_replace(numbers, rf"([tT][yY])[- ](?=(?i:{'|'.join(_ONES)})\b)", "$1_")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, rf"[^{_WORD}]+"), "")


def _measured(text: Column) -> Column:
    """``text`` with placeholders for numbers and their units."""
    prepared = _prepared(text)
    numbers = F.regexp_replace(prepared, r"\b\d[\d_]*\b", NUMBER)
    measured = F.regexp_replace(numbers, rf"{NUMBER} (?:{UNITS})(?![{_WORD}])", f"{NUMBER} {UNIT}")
    return F.when(text.rlike(r"\d"), measured).otherwise(prepared)


def _marked_words(text: Column) -> Column:
    """Words in lower case with placeholders for numbers and units, capitalised words marked."""
    inside = F.regexp_replace(_measured(text), r" (?=\p{Lu}\p{Ll})(?<![.!?:\n] )", f" {INSIDE}")
    return _words(F.lower(F.regexp_replace(inside, rf"(\p{{Lu}}\p{{Ll}})(?<![{_WORD}]..)", f"{OPENING}$1")))


def _template(marked: Column, names: tuple[str, ...]) -> Column:
    """``marked`` words with placeholders for those whose mark is in ``names``, and for numbers in words."""

    def plain(w: Column) -> Column:
        return F.when(w.isin(_SPOKEN), NUMBER).otherwise(w)

    def read(w: Column) -> Column:
        named = reduce(Column.__or__, [w.startswith(n) for n in names], F.lit(False))
        capital = F.when(named, NAME).otherwise(plain(F.substring(w, 4, 1_000_000_000)))
        # Few words start with "_", which is found out faster than whether they have a mark.
        return F.when(w.startswith("_") & (w.startswith(INSIDE) | w.startswith(OPENING)), capital).otherwise(plain(w))

    return F.transform(marked, read)


def exact_words(text: Column) -> Column:
    """Words in lower case, numbers as they are."""
    return _words(F.lower(_prepared(text)))


def template_words(text: Column, names: tuple[str, ...] = (INSIDE,)) -> Column:
    """Words in lower case with placeholders for numbers, their units, and names.

    A name is a capitalised word in the middle of a sentence, or also at its
    start if ``names`` holds ``OPENING``.
    """
    return _template(_marked_words(text), names)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def readings(text: Column) -> Column:
    """The different templates of ``text``: names inside sentences, names at their start as well, and no names."""
    return _let(
        _marked_words(text),
        lambda m: F.array_distinct(F.array(*[_template(m, names) for names in ((INSIDE,), (INSIDE, OPENING), ())])),
    )


def word_windows(texts: DataFrame, size: int, short: bool = False) -> DataFrame:
    """``texts`` with a row for every ``size`` consecutive ``words``: their place ``at`` and their ``hash``.

    With ``short``, a text of fewer words has one window, which holds them all.
    """
    rows = texts.select("*", F.posexplode("words").alias("at", "word"))
    full = F.col("at") + size <= F.size("words")
    # Hashing row by row runs as generated code, unlike a function over the array; words past the end don't count.
    following = [F.get("words", F.col("at") + k) for k in range(1, size)]
    return rows.where(full | (F.col("at") == 0) if short else full).withColumn("hash", F.xxhash64("word", *following)).drop("word")


def item_windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(item, at, hash, opening): windows of every benchmark text that have three words or more besides placeholders.

    A window is listed in each of its readings.  A text's first word is also
    read as a name on its own, as in the middle of a sentence.  ``opening``
    marks hashes that only arise when words that open a sentence are names;
    these have two words or more besides placeholders.
    """
    texts = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    inside = template_words(F.concat(F.lit("a "), F.col("text")))
    forms = texts.select(
        "item",
        F.array(
            template_words(F.col("text")),
            F.slice(inside, 2, F.greatest(F.size(inside) - 1, F.lit(0))),
            template_words(F.col("text"), ()),
            template_words(F.col("text"), (INSIDE, OPENING)),
        ).alias("forms"),
    )
    literal = F.filter(F.slice("words", F.col("at") + 1, size), lambda w: ~w.isin(NUMBER, UNIT, NAME))
    windows = (
        word_windows(forms.select("item", F.posexplode("forms").alias("form", "words")), size)
        .select("item", "form", "at", "hash", F.size(literal).alias("literal"))
    )
    telling = windows.where((F.col("form") < 2) & (F.col("literal") >= min(3, size))).select("item", "at").distinct()
    return (
        windows.where(F.col("literal") >= min(2, size))
        .join(telling, ["item", "at"])
        .groupBy("item", "at", "hash")
        .agg((F.min("form") == 3).alias("opening"))
    )


def exact_windows(benchmark: DataFrame, known: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(item, span, whole, at, hash, opening): windows of the words themselves for benchmark texts that are not ``known``.

    ``span`` is the number of words in a window: ``size``, or all of a shorter
    text.  ``whole`` marks short texts that only count as a sentence or line of
    their own.  Texts of one or two words tell nothing and are left out.
    """
    texts = (
        benchmark.select(F.col(id_col).alias("item"), exact_words(F.col(text_col)).alias("words"))
        .where(F.size("words") >= min(3, size))
        .join(known.select("item").distinct(), "item", "left_anti")
        .withColumn("span", F.least(F.size("words"), F.lit(size)))
        .withColumn("whole", (F.col("span") < size) & (F.size(F.filter("words", lambda w: w.rlike(r"^\d"))) < 3))
    )
    return (
        word_windows(texts, size, short=True)
        .select("item", "span", "whole", "at", "hash")
        .distinct()
        .withColumn("opening", F.lit(False))
    )


def sentences(text: Column) -> Column:
    """The sentences and lines of ``text``."""
    return F.split(F.coalesce(text, F.lit("")), r"[.!?]+(?=\s|$)|\n")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    block: int = 200_000,
) -> DataFrame:
    """(doc_id, item_id, similarity) for every benchmark text that a document holds.

    Both sides are turned into templates: lower-case words with placeholders
    for numbers, units and names.  A capitalised word may be a name or not, so
    each text has several readings.  ``similarity`` is the share of the item's
    windows of ``words`` template words that the document has in any reading.
    Where values
    behind placeholders differ, the passage counts only if each value of the
    item became one value throughout, as in a question asked with new numbers.

    Items too short or too full of numbers and names for such windows are
    compared word for word with their numbers, and as a whole if they have
    fewer than ``words`` words.  Such short items only count as a sentence or
    line of their own, unless they hold three numbers or more; those of one or
    two words match nothing.

    Benchmark windows are broadcast ``block`` at a time, so a large benchmark
    takes more passes over the documents, not more memory.  Texts without
    words and rows with a null id match nothing; repeated ids count as one
    document or item.
    """
    benchmark = benchmark.where(F.col(item_col).isNotNull())
    windows = stored(item_windows(benchmark, item_col, item_text_col, words), "benchmark-windows")
    exact = stored(exact_windows(benchmark, windows, item_col, item_text_col, words), "exact-windows")
    sizes = windows.select("item", "at").union(exact.select("item", "at")).groupBy("item").agg(F.countDistinct("at").alias("windows"))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def met(forms: DataFrame, listed: DataFrame, span: int, rows: int) -> list[DataFrame]:
        hashed = word_windows(forms, span).select("doc", F.col("at").alias("place"), "hash")
        blocks = max(1, -(-rows // block))
        return [hashed.join(F.broadcast(listed.where(F.pmod("hash", F.lit(blocks)) == n)), "hash") for n in range(blocks)]

    parts = met(texts.select("doc", F.explode(readings(F.col("text"))).alias("words")), windows, words, windows.count())
    verbatim = []
    for span, whole, rows in exact.groupBy("span", "whole").count().collect():
        listed = exact.where((F.col("span") == span) & (F.col("whole") == whole)).drop("span", "whole")
        read = texts.select("doc", F.explode(sentences(F.col("text"))).alias("text")) if whole else texts
        read = read.select("doc", exact_words(F.col("text")).alias("words"))
        verbatim += met(read.where(F.size("words") == span) if whole else read, listed, span, rows)
    runs = stored(
        reduce(DataFrame.union, parts)
        .groupBy("doc", "item", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("at"), F.collect_set(F.when(~F.col("opening"), F.col("at"))).alias("plain")),
        "template-matches",
    )

    def similar(found: DataFrame) -> DataFrame:
        return (
            found.select("doc", "item", F.explode("at").alias("at"))
            .groupBy("doc", "item")
            .agg(F.countDistinct("at").alias("met"))
            .join(sizes, "item")
            .withColumn("similarity", F.col("met") / F.col("windows"))
            .where(F.col("similarity") >= similarity)
            .select("doc", "item", "similarity")
        )

    likely = stored(runs.join(similar(runs).select("doc", "item"), ["doc", "item"]), "likely-leaks")
    found = consistent(likely, docs, benchmark, id_col, text_col, item_col, item_text_col, words).drop("shift")
    for part in verbatim:
        found = found.union(part.select("doc", "item", F.array("at")))
    return similar(found).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "similarity"
    )


def consistent(
    runs: DataFrame, docs: DataFrame, benchmark: DataFrame,
    id_col: str, text_col: str, item_col: str, item_text_col: str, words: int,
) -> DataFrame:
    """The ``runs`` in which equal values of the item stand for equal values of the document.

    Words that open a sentence count as values too.  Where only they differ,
    a run keeps the windows that match without taking them for names.
    """
    raw = exact_words(F.col("text"))
    kinds = F.arrays_zip(
        raw.alias("w"), template_words(F.col("text")).alias("t"), template_words(F.col("text"), (INSIDE, OPENING)).alias("o")
    )
    slots = F.filter(
        F.transform(kinds, lambda w, i: F.struct(
            i.alias("at"), w["w"].alias("value"), w["t"].isin(NUMBER, UNIT, NAME).alias("inner"), (w["o"] == NAME).alias("name"))),
        lambda s: s["inner"] | s["name"],
    )
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).select("item", slots.alias("slots"))

    def within(at: str, slot: Column) -> Column:
        return (slot["at"] >= F.array_min(at)) & (slot["at"] < F.array_max(at) + words)

    found = stored(
        runs.join(items, "item").select(
            "doc", "item", "shift", "at", "plain", F.filter("slots", lambda s: within("at", s)).alias("slots")
        ),
        "slots",
    )
    values = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(
        found.where(F.size("slots") > 0), "doc"
    ).select(
        "doc", "item", "shift", "at", "plain",
        _let(raw, lambda r: F.transform("slots", lambda s: F.struct(
            s["value"].alias("a"), F.get(r, s["at"] + F.col("shift")).alias("b"), (s["inner"] & within("plain", s)).alias("inner")
        ))).alias("pairs"),
    )

    def equal(pairs: Column) -> Column:
        both = F.transform(pairs, lambda p: F.struct(p["a"], p["b"]))
        return F.size(F.array_distinct(both)) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["a"])))

    kept = F.when(equal(F.col("pairs")), F.col("at")).when(equal(F.filter("pairs", lambda p: p["inner"])), F.col("plain"))
    return (
        values.select("doc", "item", "shift", kept.alias("at"))
        .where(F.size("at") > 0)
        .union(found.where(F.size("slots") == 0).select("doc", "item", "shift", "at"))
    )


def leaks_report(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark text that it holds."""
    return find_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
