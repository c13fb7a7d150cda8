"""Language identification by compression.

Each language has a dictionary: excerpts of labelled texts, given to zstandard
as raw content. A text compresses best with the dictionary of its own language.
Texts whose best two languages come out nearly equal are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_LETTERS = re.compile(r"[\W\d_]+")
BLOCK = 4096


def learn_dictionaries(
    documents: DataFrame, excerpts: int = 256, excerpt_chars: int = 512, key: str = "doc_id"
) -> dict[str, bytes]:
    """One dictionary for each value of ``lang``.

    Learns from a bounded sample: about ``excerpts`` documents of a language,
    chosen by a hash of ``key``, and ``excerpt_chars`` characters from a hashed
    place in each. Rows without text or ``lang`` are left out.
    """
    labelled = documents.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    if not counts:
        return {}
    size = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("lang"))
    place = F.xxhash64(key)
    start = F.pmod(place, F.greatest(F.length("text") - excerpt_chars, F.lit(1))).cast("int") + 1
    sample = (
        labelled.where(F.pmod(F.xxhash64(F.lit(1), key), size) < excerpts)
        .select("lang", place.alias("place"), F.substring("text", start, F.lit(excerpt_chars)).alias("excerpt"))
    ).collect()
    found: dict[str, dict[str, None]] = {lang: {} for lang in counts}
    for row in sorted(sample):
        found[row["lang"]][_letters(row["excerpt"])] = None  # copies count once
    return {lang: " ".join(x).encode() for lang, x in found.items() if any(x)}


def _letters(text: str) -> str:
    return NOT_LETTERS.sub(" ", text).lower().strip()


def identify(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.004, level: int = 3) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``accepted`` to documents;
    input columns of these names are replaced. Only ``text`` is read.

    The whole text is compressed in blocks of 4 KB. ``margin`` is how much larger
    the second-best result is than the best, as a share of it, and ``score``
    weighs all languages, each byte more halving a language's weight. Texts
    without a letter, and NULL, get ``und`` with score 0. A text is accepted if
    its margin is at least ``min_margin``.
    """
    languages = sorted(dictionaries)

    @F.pandas_udf("lang_pred string, score double, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for lang in languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
        for texts in batches:
            yield pd.DataFrame([_best(t, coders, languages) for t in texts], columns=["lang_pred", "score", "margin"])

    return (
        documents.drop("lang_pred", "score", "margin", "accepted")
        .withColumn("found", predict("text")).select("*", "found.*").drop("found")
        .withColumn("accepted", F.col("margin") >= min_margin)
    )


def _best(text: str | None, coders: list, languages: list[str]) -> tuple[str, float, float]:
    letters = _letters(text or "")
    if not languages or not any(map(str.isalpha, letters)):
        return "und", 0.0, 0.0
    data = letters.encode(errors="replace")
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in coders])
    best = int(sizes.argmin())
    others = np.delete(sizes, best)
    margin = float((others.min() - sizes[best]) / sizes[best]) if len(others) else 1.0
    return languages[best], float(1 / np.exp2(-np.minimum(sizes - sizes[best], 60.0)).sum()), margin
