"""Language identification with multinomial naive Bayes over character n-grams.

A text is lower-cased, everything but letters becomes a single space, and its
one- to three-letter sequences are hashed into a fixed number of buckets.
Counting buckets per language gives a matrix of log probabilities whose size
depends only on the number of buckets and languages, so it can be sent to
every task.  A text is scored by summing the matrix rows of its n-grams in
numpy, a slice of many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.llm.storage import table

BUCKET_BITS = 16
ORDERS = 3
SLICE = 250_000
UNKNOWN = "und"
SPACE = 32


class LanguageModel(NamedTuple):
    """Languages, their log priors, and log probabilities per language and bucket."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For every code point whether it is a letter; made once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of text numbers and pieces of at most ``SLICE`` characters."""
    rows, pieces, length = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), SLICE):
            piece = text[at:at + SLICE].lower()
            if length and length + len(piece) > SLICE:
                yield rows, pieces
                rows, pieces, length = [], [], 0
            rows.append(row)
            pieces.append(piece)
            length += len(piece)
    if rows:
        yield rows, pieces


def ngram_buckets(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, order by order, and the piece each is from.

    Pieces are set apart by spaces, and n-grams never begin in one piece and
    end with letters of another.
    """
    codes = np.frombuffer(" ".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(pieces), dtype=np.int32), [len(p) + 1 for p in pieces])[:len(codes)]
    letter = _letter_table()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes, owner = np.where(letter, codes, SPACE)[keep].astype(np.uint64), owner[keep]
    found, owners, rolling = [], [], np.zeros(len(codes), np.uint64)
    for order in range(ORDERS):
        rolling = codes[order:] + (rolling[:-1] if order else rolling) * np.uint64(1_000_003)
        mixed = (rolling + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        owners.append(owner[order:])
    return np.concatenate(found), np.concatenate(owners)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket counts per language of one task's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            total = counts.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
            for _, pieces in _slices(list(texts)):
                total += np.bincount(ngram_buckets(pieces)[0], minlength=len(total))
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"language": language, "bucket": used, "n": total[used]})


def fit_languages(labelled: DataFrame, rows_per_language: int = 3000, smoothing: float = 0.1, seed: int = 7) -> LanguageModel:
    """Fit the model on ``text`` and ``language``.

    About ``rows_per_language`` texts of each language are drawn; the priors
    come from all rows.  Rows with a null in either column are left out.
    Without any row the model knows no language and calls every text unknown.
    """
    usable = labelled.select("text", "language").where("text is not null and language is not null")
    sizes = dict(usable.groupBy("language").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << BUCKET_BITS)))
    sample = usable.sampleBy("language", {k: min(1.0, rows_per_language / n) for k, n in sizes.items()}, seed)
    counted = (sample.mapInPandas(_count, "language string, bucket int, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((len(languages), 1 << BUCKET_BITS), smoothing)
    counts[[languages.index(x) for x in counted["language"]], counted["bucket"]] += counted["n"]
    priors = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), np.log(counts / counts.sum(1, keepdims=True)))


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each text (-1: none) and its posterior probability."""
    totals, grams = np.tile(model.priors, (len(texts), 1)), np.zeros(len(texts), np.int64)
    for rows, pieces in _slices(texts):
        buckets, owner = ngram_buckets(pieces)
        np.add.at(grams, rows, np.bincount(owner, minlength=len(pieces)))
        for language, weights in enumerate(model.weights):
            np.add.at(totals[:, language], rows, np.bincount(owner, weights[buckets], len(pieces)))
    if not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    best = totals.argmax(1) if len(texts) else np.zeros(0, int)
    odds = np.exp(totals - totals.max(1, keepdims=True))
    return np.where(grams > 0, best, -1), np.where(grams > 0, odds.max(1) / odds.sum(1), 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to documents.

    Whole texts are read, however long.  A null text, or one without letters,
    gets ``und`` and score 0.  Columns of ``docs`` that bear one of the two
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred:string,lang_score:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for texts in batches:
            best, score = score_texts(list(texts), shared.value)
            yield pd.DataFrame({"lang_pred": names[best], "lang_score": score})

    return docs.withColumn("_found", predict(F.col(text))).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "lang_score": F.col("_found.lang_score")}).drop("_found")


def held_out(key):
    """Whether a row is kept from training: a third of all, by its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))).select("text", F.col("lang").alias("language")))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
