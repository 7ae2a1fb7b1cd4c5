"""Toxicity scores from weak supervision.

Many simple voters look at a text: lists of insults, patterns such as
shouting, and beginnings of words that labelled toxic texts use far more often
than others.  Single voters are unreliable and repeat each other.  A
generative label model weighs them, with the given label as one more voter,
into a probability for every training text.  A linear classifier then learns
these probabilities from the text alone and scores the whole corpus.

Word beginnings make the classifier hold for inflected and compound forms it
has not seen.  They have any length up to the whole word, because languages
differ in where a word begins to tell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.llm.label_model import fit_linear, posterior_labels
from heatlens.llm.language_id import held_out
from heatlens.llm.storage import table
from heatlens.sources.stored import written

WORD = re.compile(r"[^\W\d_]+")
#: Letters of the shortest beginnings; shorter words count whole.
HEAD = 4
STEMS = 400
#: Beginnings that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000
PRIME = (1 << 61) - 1
THRESHOLD = 0.7

#: Common insults by language.
INSULTS = {
    "English": "idiot moron stupid dumb loser scum trash garbage clown worthless pathetic disgusting".split(),
    "German": "idiot dumm trottel abschaum versager ekelhaft wertlos widerlich".split(),
    "French": "idiot imbécile crétin ordure minable dégoûtant débile".split(),
    "Spanish": "idiota imbécil estúpido basura escoria asqueroso inútil".split(),
}
#: Ways of attacking somebody that don't depend on a single word.
PATTERNS = (
    re.compile(r"\b(?:you(?:'re| are)|du bist|tu es|eres) (?:an? |such an? |so |ein |une? )?\w+[!.]", re.I),
    re.compile(r"\b(?:shut up|get lost|go away|halt die|ferme la|cállate)\b", re.I),
    re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"),
    re.compile(r"[!?]{3,}"),
)


class ToxicityModel(NamedTuple):
    """Word beginnings and the weights of their presence, of the voters, and of the intercept."""

    stems: list[str]
    weights: np.ndarray


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _voters(text: str | None, words: set[str]) -> list[bool]:
    """Votes of the lists and patterns."""
    return [not words.isdisjoint(known) for known in INSULTS.values()] + [bool(p.search(text or "")) for p in PATTERNS]


class _Reader:
    """Turns texts into features: present word beginnings and votes."""

    def __init__(self, stems: list[str]) -> None:
        self.place = {s: i for i, s in enumerate(stems)}
        self.heads = {s[:HEAD] for s in stems}
        self.lengths = sorted({max(HEAD, len(s)) for s in stems})

    def __call__(self, text: str | None) -> list[int]:
        words = _words(text)
        likely = [w for w in words if w[:HEAD] in self.heads]
        stems = {self.place.get(w[:n]) for w in likely for n in self.lengths} - {None}
        return [*stems, *(len(self.place) + i for i, vote in enumerate(_voters(text, words)) if vote)]


def _beginnings(word: str) -> list[int]:
    """Hashes of a word's beginnings, shortest first; each follows from the one before, however long the word."""
    hashes = list(accumulate(map(ord, word), lambda h, c: (h * 1_000_003 + c) % PRIME, initial=1))
    return hashes[min(HEAD, len(word)):]


def _telling(sample: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Hash and length of the beginnings at least ten times as common in toxic texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: tuple[Counter, Counter] = Counter(), Counter()

        def counted() -> pd.DataFrame:
            rows = [(*stem, n, kind) for kind, total in enumerate(totals) for stem, n in total.items()]
            return pd.DataFrame(rows, columns=["stem", "length", "n", "toxic"]).astype("int64")

        for batch in batches:
            for text, kind in zip(batch["text"], batch["toxic"], strict=True):
                totals[kind].update({(h, n) for w in _words(text) for n, h in enumerate(_beginnings(w), min(HEAD, len(w)))})
                if len(totals[0]) + len(totals[1]) > COUNTED_AT_ONCE:
                    yield counted()
                    totals[0].clear()
                    totals[1].clear()
        yield counted()

    of = lambda kind: F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0))
    counts = sample.mapInPandas(count, "stem long, length long, n long, toxic long").groupBy("stem", "length").agg(
        of(1).alias("used"), of(0).alias("elsewhere"))
    ratio = (F.col("used") / toxic) / ((F.col("elsewhere") + 0.5) / (clean + 1))
    return counts.where((F.col("used") >= max(3, toxic // 200)) & (ratio >= 10)).select("stem", "length")


def telling_stems(sample: DataFrame, toxic: int, clean: int, most: int = STEMS) -> list[str]:
    """Word beginnings at least ten times as common in toxic texts.

    Each one chosen explains the most toxic texts that those before it leave
    unexplained, the shortest of equals.  So the words that copies of one toxic
    text share by accident are passed over once its insults are known.
    """
    telling = _telling(sample, toxic, clean).toPandas().sort_values(["length", "stem"])["stem"].to_numpy()
    if not len(telling):
        return []
    insulting = sample.where("toxic = 1").select("text")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {s: i for i, s in enumerate(telling.tolist())}
        for batch in batches:
            found = [{place.get(h) for w in _words(t) for h in _beginnings(w)} - {None} for t in batch["text"]]
            yield pd.DataFrame({"present": [sorted(f) for f in found]})

    texts = insulting.mapInPandas(read, "present array<int>").toPandas()["present"]
    users = np.repeat(np.arange(len(texts)), texts.str.len().to_numpy(int))
    used = np.concatenate([np.zeros(0, int), *texts]).astype(int)
    chosen: list[int] = []
    while len(chosen) < most and len(used):
        explained = np.bincount(used)
        best = int(explained.argmax())
        if explained[best] < 3:
            break
        chosen.append(int(telling[best]))
        left = ~np.isin(users, users[used == best])
        users, used = users[left], used[left]

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, found = frozenset(chosen), {}
        for batch in batches:
            for word in set().union(*map(_words, batch["text"])):
                for n, h in enumerate(_beginnings(word), min(HEAD, len(word))):
                    if h in wanted and h not in found:
                        found[h] = word[:n]
        yield pd.DataFrame({"stem": list(found), "letters": list(found.values())}).astype({"stem": "int64", "letters": str})

    letters = dict(insulting.mapInPandas(spell, "stem long, letters string").distinct().collect())
    return [letters[s] for s in chosen]


def fit_toxicity(texts: DataFrame, labels: DataFrame, key: str = "doc_id", rows_per_class: int = 5000, seed: int = 3) -> ToxicityModel:
    """Fit the model on texts with labels (``toxic``, 0 or 1).

    About ``rows_per_class`` labelled texts of either class are drawn.  Without
    toxic or without clean examples, every text scores as the voters' silence.
    """
    labelled = labels.where("toxic in (0, 1)").select(key, "toxic")
    sizes = dict(labelled.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel([], np.append(np.ones(len(INSULTS) + len(PATTERNS)), -5.0))
    drawn = labelled.sampleBy("toxic", {k: min(1.0, rows_per_class / n) for k, n in sizes.items()}, seed)
    # at most about twice rows_per_class ids
    sample = written(texts.join(F.broadcast(drawn), key).select("text", "toxic"), "toxicity-sample")
    counts = dict(sample.groupBy("toxic").count().collect())
    stems = telling_stems(sample, counts.get(1, 0), counts.get(0, 0)) if counts.get(1) else []

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(stems)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "present": [reader(t) for t in batch["text"]]})

    rows = sample.mapInPandas(read, "toxic int, present array<int>").toPandas()
    given = rows["toxic"].to_numpy(float)
    features = np.zeros((len(rows), len(stems) + len(INSULTS) + len(PATTERNS)), np.int8)
    for row, present in enumerate(rows["present"]):
        features[row, present] = 1
    stands_for = np.where(given == 1, sizes[1] / max(counts.get(1, 0), 1), sizes[0] / max(counts.get(0, 0), 1))
    posterior = posterior_labels(np.column_stack([features, given, 1 - given]), np.where(given == 1, 0.9, 0.1), stands_for)
    return ToxicityModel(stems, fit_linear(features, posterior, stands_for))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to documents.

    Whole texts are read.  Null and empty texts get the score of a text in
    which nothing was found.  A column of ``docs`` called ``toxicity`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader, weights = _Reader(shared.value.stems), shared.value.weights
        for texts in batches:
            odds = np.array([weights[reader(t)].sum() for t in texts], float) + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return docs.withColumn("toxicity", score(F.col(text)))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
