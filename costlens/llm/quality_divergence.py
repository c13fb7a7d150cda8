"""Quality rules by distribution divergence.

Two histograms describe a document: its characters by class, and how often it
uses each of its language's most common short words. Both are compared with the
same histograms over all documents of the language by Jensen-Shannon distance.
Ordinary prose stays near its language; symbol noise, shouting, tables and lists
of numbers do not.

Everything here is a DataFrame expression, and the references come from all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.columns import words
from costlens.sources.tables import stored

#: Character classes besides white space and all other characters, which are mostly small letters.
CLASSES = ("[A-Z]", "[0-9]", r"[!-/:-@\[-`{-~]")
SYMBOLS = "[#*$%&|<>]"


def common_words(documents: DataFrame, top: int = 12, longest: int = 5) -> DataFrame:
    """``lang`` and ``common``: its ``top`` most frequent words of at most
    ``longest`` characters, counted over all documents. NULL is a language too."""
    every = documents.select("lang", F.explode(words("text")).alias("word")).where(F.length("word") <= longest)
    counts = every.groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    best = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    return best.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]).alias("common"))


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules use to documents, which have a column
    ``common`` of words to count:

    - ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words in three-word windows that occur twice or more
    - ``classes``, ``uses``: characters by class; uses of each common word, then of all others
    """
    text = F.coalesce("text", F.lit(""))
    size = F.length(text)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = documents.withColumns({"w": words("text"), "lines": lines})
    out = out.withColumns({
        "n_words": F.size("w").cast("long"),
        "word_chars": F.length(F.array_join("w", "")).cast("long"),
        "of_class": F.array(*[F.regexp_count(text, F.lit(c)).cast("long") for c in CLASSES]),
        "windows": F.when(F.size("w") > 3, F.transform(
            F.sequence(F.lit(0), F.size("w") - 3), lambda i: F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2))
        )).otherwise(F.array().cast("array<long>")),
    })
    # Only texts with a repeated window are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    out = out.withColumn("by_hash", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: F.coalesce(F.get("by_hash", i)["h"] == x["h"], F.lit(False))
    out = out.withColumn("at", F.sort_array(F.transform(
        F.filter("by_hash", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]
    )))
    covered = F.aggregate(
        F.transform("at", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("at", j + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b
    )
    uses = F.transform(F.coalesce("common", F.array().cast("array<string>")), lambda c: F.col("n_words") - F.size(F.array_remove("w", c)))
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda x, y: x + y)
    out = out.withColumns({
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "classes": F.concat("of_class", F.array(size - F.col("word_chars"), F.col("word_chars") - total("of_class"))),
        "some": uses,
    }).withColumn("uses", F.array_append("some", F.col("n_words") - total("some")))
    return out.drop("w", "of_class", "lines", "windows", "by_hash", "at", "some", "common")


def divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, from 0 to 1; NULL if one is empty."""
    share = lambda h: F.transform(h, lambda x: x / F.nullif(F.aggregate(h, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(share(p), share(q), lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge_quality(
    documents: DataFrame, carry: list[str], max_class_distance: float = 0.28, min_uses: float = 8,
    min_words: int = 50, min_chars: int = 200,
) -> DataFrame:
    """The columns ``carry`` of documents with the counts of ``measure``,
    ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than 50 words and for texts with more
    than half their words in repeated three-word windows. Other documents are kept
    unless their characters are further than ``max_class_distance`` from their language,
    or their words at least as far as those of a text with none of its common words.

    Histograms of texts with fewer than ``min_words`` words or ``min_chars`` characters
    say little, so they do not count against a text, nor does an empty reference. Words
    count only where the language lets expect ``min_uses`` common ones in a text of that
    length: with fewer, chance alone takes prose as far. NULL texts have no words.
    Documents without ``lang`` are compared with each other.
    """
    made = [*carry, "lang"] if "lang" not in carry else carry
    common = F.broadcast(common_words(documents))  # one row for each language code
    slim = documents.select(*dict.fromkeys([*made, "text"]))
    with_words = slim.join(common.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")), "left").drop("of_lang")
    counted = measure(with_words)
    counts = [c for c in counted.columns if c not in slim.columns]
    counted = stored(counted.select(*made, *counts), "quality-counts")

    bins = lambda name, n: F.array(*[F.sum(F.get(name, F.lit(i))).cast("double") for i in range(n)])
    reference = counted.groupBy(F.col("lang").alias("of_lang")).agg(
        bins("classes", len(CLASSES) + 2).alias("lang_classes"), F.max(F.size("uses")).alias("n"), bins("uses", 13).alias("lang_uses")
    ).withColumn("lang_uses", F.slice("lang_uses", F.lit(1), F.col("n"))).drop("n")
    others = F.element_at("lang_uses", -1)
    unused = F.transform("lang_uses", lambda x, i: (i == F.size("lang_uses") - 1).cast("double"))
    reference = reference.withColumns({
        "common_share": 1 - others / F.nullif(F.aggregate("lang_uses", F.lit(0.0), lambda a, b: a + b), F.lit(0.0)),
        "max_word_distance": divergence(unused, F.col("lang_uses")),
    })
    judged = counted.join(F.broadcast(reference), F.col("lang").eqNullSafe(F.col("of_lang")), "left").drop("of_lang")
    long_enough = (F.col("n_words") >= min_words) & (F.col("word_chars") >= min_chars)
    doubles = lambda name: F.transform(name, lambda x: x.cast("double"))
    judged = judged.withColumns({
        "class_distance": F.when(long_enough, divergence(doubles("classes"), F.col("lang_classes"))),
        "word_distance": F.when(long_enough, divergence(doubles("uses"), F.col("lang_uses"))),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })
    strange = (F.col("word_distance") >= F.col("max_word_distance")) & (F.col("n_words") * F.col("common_share") >= min_uses)
    far = (F.col("class_distance") > max_class_distance) | strange
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
    return judged.drop("lang_classes", "lang_uses", "common_share", "max_word_distance")
