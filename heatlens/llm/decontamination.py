"""Find benchmark passages inside documents, small edits included.

A benchmark item is looked for in windows of its own number of words.  Two
sequences a few word edits apart are brought into a form in which they differ
in few places by the CGK random walk: it copies the word it stands on to the
output and then stays or steps on, as a random bit drawn for this step and
word says.  After an insertion or deletion two walks soon fall into step
again.  So the outputs can be hashed by a few sampled places; windows
and items that agree on a sample are compared by their exact edit distance.
Each of many walks has its own bits and samples, which sets the recall.

Only windows that can hold an item are embedded.  Each word edit spoils at
most ``g`` runs of ``g`` words, so a window close enough to an item of ``n``
words shares at least ``n - g + 1 - g * edits`` such runs with it.  The index
takes the longest runs, up to three words, for which this number is positive.
The count rules out almost all of a clean corpus and loses nothing.

Every text is read whole and on its own, in one pass without a shuffle.
Benchmarks are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.llm.storage import table

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: their scripts put no spaces between words.
UNSPACED = "\u0e01-\u0e4e\u0e81-\u0ece\u1000-\u1049\u1780-\u17d3\u3041-\u309f\u30a1-\u30fa\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W_{UNSPACED}]+|[{UNSPACED}]")
SIMILARITY = 0.8
WALKS = 12
SAMPLES = 4
MOST_SAMPLED_PLACES = 4
#: Short items differ in a large part of their words, so fewer places are sampled at once: one for so many words.
WORDS_PER_SAMPLED_PLACE = 5
BLOCK_CHARACTERS = 20_000_000
LONGEST_RUN = 3
RUN_BITS = 22
UNKNOWN_WORD = 0
#: Words share random bits by their number modulo this, and steps by theirs, which bounds the table of bits.
WORD_KINDS = 1024
STEP_KINDS = 512
#: Windows embedded at a time, which bounds the memory that a text of many matching windows takes.
WINDOWS_AT_ONCE = 20_000


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits; single characters in scripts without spaces."""
    return WORD.findall((text or "").lower())


def edits_allowed(words: int, similarity: float) -> int:
    """Most word edits that leave an item of this length similar enough."""
    return int(words * (1 - similarity) + 1e-9)


def runs_shared(words: int, edits: int) -> tuple[int, int]:
    """Length of the word runs to compare, and how many an item and its edited copy share at least."""
    for length in range(min(LONGEST_RUN, words), 1, -1):
        if (shared := words - length + 1 - length * edits) > 0:
            return length, shared
    return 1, max(1, words - edits)


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` words in a row, along the last axis."""
    count = codes.shape[-1] - length + 1
    mixed = codes[..., :max(0, count)]
    for after in range(1, length):
        mixed = mixed * 1_000_003 + codes[..., after:after + count]
    return ((mixed.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - RUN_BITS)).astype(np.int64)


def closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between an item and any passage of ``words``, and where the first such passage begins."""
    # cost and beginning in one number: an edit outweighs any beginning
    edit = len(words) + 1
    places = np.arange(edit)
    row = places
    for word in item:
        below = row + edit
        below[1:] = np.minimum(below[1:], row[:-1] + edit * (words != word))
        row = np.minimum.accumulate(below - edit * places) + edit * places
    return divmod(int(row.min()), edit)


class BenchmarkIndex:
    """Benchmark items, hashed for the search.

    Items of equal length form a class that is searched together.  Items too
    short for a single edit are found word for word; those without words are left out.
    """

    def __init__(self, items: list[tuple[int, str | None]], similarity: float = SIMILARITY, seed: int = 11) -> None:
        split = [(key, words) for key, text in items if (words := words_of(text))]
        self.similarity = similarity
        self.codes = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in split for w in words), UNKNOWN_WORD + 1)}
        self.random = np.random.default_rng(seed)
        self.bits = self.random.integers(0, 2, (STEP_KINDS, WALKS, WORD_KINDS), dtype=np.int8)
        classes = defaultdict(list)
        for key, words in split:
            classes[len(words)].append((key, np.array([self.codes[w] for w in words], np.int64)))
        self.classes = [self._class(length, members) for length, members in sorted(classes.items())]
        self.known, self.fewest, self.by_run = {}, {}, {}
        for number, c in enumerate(self.classes):
            size = c["run"]
            self.known.setdefault(size, np.zeros(1 << RUN_BITS, bool))[c["runs"]] = True
            self.fewest[size] = min(self.fewest.get(size, c["shared"]), c["shared"])
            by_run = self.by_run.setdefault(size, defaultdict(list))
            for run in c["runs"].tolist():
                by_run[run].append(number)

    def _class(self, length: int, members: list[tuple[int, np.ndarray]]) -> dict:
        items = np.stack([w for _, w in members])
        allowed = edits_allowed(length, self.similarity)
        run, shared = runs_shared(length, allowed)
        sampled = min(MOST_SAMPLED_PLACES, max(1, length // WORDS_PER_SAMPLED_PLACE))
        places = self.random.integers(0, 3 * length, (WALKS, SAMPLES, sampled))
        taken = defaultdict(list)
        for (walk, sample, place), step in np.ndenumerate(places):
            taken[int(step)].append((walk, sample, (len(self.codes) + 2) ** place % (1 << 62)))
        made = {"length": length, "keys": [k for k, _ in members], "items": items, "allowed": allowed, "run": run,
                "shared": shared, "runs": np.unique(run_hashes(items, run)), "taken": taken, "buckets": defaultdict(list)}
        hashes = self._samples(made, np.append(items.ravel(), UNKNOWN_WORD), np.arange(len(items)) * length)
        for item, values in enumerate(hashes.tolist()):
            for sample, value in enumerate(values):
                made["buckets"][sample, value].append(item)
        return made

    def _samples(self, of: dict, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the windows that begin at ``starts`` by every walk and hash the sampled places."""
        length, end = of["length"], len(self.codes) + 1
        walks = np.arange(WALKS)[:, None]
        at = np.zeros((WALKS, len(starts)), np.int64)
        hashes = np.zeros((WALKS, SAMPLES, len(starts)), np.int64)
        for step in range(max(of["taken"]) + 1):
            word = np.where(at < length, words[starts + at], end)
            for walk, sample, weight in of["taken"].get(step, ()):
                hashes[walk, sample] += word[walk] * weight
            at = np.minimum(at + self.bits[step % STEP_KINDS][walks, word % WORD_KINDS], length)
        return hashes.reshape(-1, len(starts)).T

    def search(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Items found in a text: key, words, least edits, and first word of the best passage."""
        words = words_of(text)
        codes = np.fromiter(map(self.codes.get, words, repeat(UNKNOWN_WORD)), np.int64, len(words))
        for size, known in self.known.items():
            runs = run_hashes(codes, size)
            places = np.flatnonzero(known[runs])
            if len(places) < self.fewest[size]:
                continue
            runs = runs[places]
            shared = Counter()
            for run, times in zip(*(a.tolist() for a in np.unique(runs, return_counts=True)), strict=True):
                for number in self.by_run[size][run]:
                    shared[number] += times
            for number, count in shared.items():
                of = self.classes[number]
                if count >= of["shared"]:
                    yield from self._search_class(of, codes, places[np.isin(runs, of["runs"])])

    def _search_class(self, of: dict, codes: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        length, allowed = of["length"], of["allowed"]
        hits = np.zeros(len(codes) + 1, np.int64)
        hits[places + 1] = 1
        before = np.cumsum(hits)
        # insertions make the passage longer than the item, and words may be missing at either end of the text
        starts = np.arange(-allowed, len(codes) - length + allowed + 1)
        reach = length + allowed
        inside = before[np.clip(starts + reach - of["run"] + 1, 0, len(codes))] - before[np.clip(starts, 0, len(codes))]
        starts = starts[inside >= of["shared"]]
        around = np.concatenate([np.zeros(allowed, np.int64), codes, np.zeros(reach + allowed, np.int64)])
        best = {}
        for first in range(0, len(starts), WINDOWS_AT_ONCE):
            some = starts[first:first + WINDOWS_AT_ONCE]
            for item, windows in self._meetings(of, around, some + allowed).items():
                met = some[windows]
                # windows that overlap are compared as one stretch of text
                for stretch in np.split(met, np.flatnonzero(np.diff(met) > reach) + 1):
                    begin = max(0, int(stretch[0]))
                    edits, start = closest_passage(of["items"][item], codes[begin:int(stretch[-1]) + reach])
                    if edits <= allowed:
                        best[item] = min(best.get(item, (edits, begin + start)), (edits, begin + start))
        for item, (edits, start) in best.items():
            yield of["keys"][item], length, edits, start

    def _meetings(self, of: dict, words: np.ndarray, starts: np.ndarray) -> dict[int, list[int]]:
        """For each item the windows, in order, that agree with it on a sample."""
        meets = defaultdict(list)
        for window, hashes in enumerate(self._samples(of, words, starts).tolist()):
            for item in {i for key in enumerate(hashes) for i in of["buckets"].get(key, ())}:
                meets[item].append(window)
        return meets


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts of about ``BLOCK_CHARACTERS``, one at a time."""
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(key).cast("long"), text)
    parts = (items.agg(F.sum(F.length(text))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64(key, text), F.lit(parts)) == part).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id",
               text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Words are compared without case and punctuation; in scripts without spaces
    every character counts as a word.  An item counts as found when at most
    ``1 - similarity`` of its number of words in edits lead to a passage of the
    text, so items of a few words must occur word for word.  ``edits`` is the
    least found and ``first_word`` where the first such passage begins.  Null and empty texts hold nothing; repeated documents and
    items are reported each on their own; an empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, words int, edits int, first_word long"
    found = spark.createDataFrame([], schema)
    for items in _blocks(benchmark, item_key, item_text):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = BenchmarkIndex(shared.value, similarity)
            for batch in batches:
                rows = [(k, *leak) for k, t in zip(batch["key"], batch["text"], strict=True) for leak in index.search(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "words", "edits", "first_word"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("text is not null")
        found = found.unionByName(texts.mapInPandas(search, schema))
    return found


def leaked_documents(spark, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passage."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
