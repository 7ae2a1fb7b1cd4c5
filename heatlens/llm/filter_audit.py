"""What quality filters remove in every order in which they can be applied.

Filters overlap: a document that one removes would often have failed another.
The audit counts, per part of the corpus, what each filter removes at each
place of each order, so that redundant or harmful filters can be told.

Four filters look at one text alone.  The fifth removes repeats: all copies of
a text but the one with the smallest id, wherever in the table it is.  The
files are read as a stream that ends with the last file, one micro-batch
after the other.  Keyed state holds the smallest id seen per text and who has
it.  When a smaller one arrives, the former holder becomes a repeat: its
earlier count is taken back and it is counted again as failing one filter
more.  So the counts hold for all files read so far at any time, and new
files can be added later without reading the old ones again.

Each task first merges the copies it reads, so a text that a third of all
documents share reaches its state as a few rows per task.  Documents are
counted by the set of filters they fail; the orders are worked out on those
counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from heatlens.llm.storage import table
from heatlens.llm.source_mix import WORDS
from heatlens.session import fresh_dir

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"

COUNT_COLUMNS = ["failing", "part", "good", "toxic", "number"]
COUNTS = "failing int, part string, good int, toxic int, number long"
HOLDERS = "low long, part array<string>, good array<int>, toxic array<int>, number array<long>"
#: Rows of which a task merges the copies at a time.
MERGED_ROWS = 200_000

#: Buckets of texts per shuffle partition.
BUCKETS = 4

#: State lives on the executors' disks instead of their heaps, and only its changes are saved after a batch.
#: Disk is taken as it is needed: reserving it costs some megabytes per partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def failed_filters(text: Column) -> Column:
    """Bits of the first four filters that a text fails; null is empty.

    A: fewer than 200 words.  B: under half of the words are distinct.  C:
    more than 2 % of the characters are capitals A-Z.  D: holds one of #$%&*|.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))
    fails = [F.size(words) < LEAST_WORDS,
             100 * F.size(F.array_distinct(words)).cast("long") < LEAST_DISTINCT_PERCENT * F.size(words).cast("long"),
             100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MOST_CAPITALS_PERCENT * F.char_length(text).cast("long"),
             text.rlike(SYMBOLS)]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0)).cast("int")


def _merge_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count equal rows; copies above the smallest id of their text lose their id."""

    def merged(rows: list[pd.DataFrame]) -> pd.DataFrame:
        docs = pd.concat(rows)
        docs["id"] = docs["id"].where(docs["id"] == docs.groupby("text_key")["id"].transform("min"), -1)
        docs["above"] = docs["id"] == -1
        return docs.groupby(list(docs.columns), sort=False).size().rename("number").reset_index()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= MERGED_ROWS:
            yield merged(held)
            held, size = [], 0
    if size:
        yield merged(held)


class TextHolders(StatefulProcessor):
    """Keeps who holds the smallest id of every text, and yields changes of the counts.

    Groups are buckets of texts, since a group costs far more than a text.
    Within a bucket, state is kept and looked up text by text.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.holders = handle.getMapState("holders", "text_key binary", HOLDERS)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timer_values: TimerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            counts = []
            columns = (batch[c].tolist() for c in ("text_key", "failing", "id", "part", "good", "toxic", "number", "above"))
            for text_key, failing, id_, *owner, above in zip(*columns, strict=True):
                if above:
                    counts.append((failing | REPEATED, *owner))
                else:
                    counts += self._place(text_key, failing, id_, owner)
            yield pd.DataFrame(counts, columns=COUNT_COLUMNS)

    def _place(self, text_key: bytes, failing: int, id_: int, owner: list) -> Iterator[tuple]:
        """Counts for a copy that may hold the smallest id, and for those that it displaces."""
        low, *owners = self.holders.getValue((text_key,)) or (id_, [], [], [], [])
        if id_ > low:
            yield failing | REPEATED, *owner
            return
        if id_ < low:
            for *former, number in zip(*owners, strict=True):
                yield failing, *former, -number
                yield failing | REPEATED, *former, number
            owners = [[], [], [], []]
        yield failing, *owner
        self.holders.updateValue((text_key,), (id_, *([*values, one] for values, one in zip(owners, owner, strict=True))))

    def close(self) -> None:
        pass


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings for the time in which a query starts; it keeps its own copy."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_audit(docs: DataFrame, labels: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Count the documents of a stream by the filters they fail, until its files are read.

    ``docs`` is a stream with ``doc_id``, ``text`` and ``source``; ``labels`` is a
    table with ``doc_id``, ``quality`` and ``toxic``.  Changes of the counts are
    appended to ``out_dir``.  Started again with the same folders and number of
    shuffle partitions, the audit goes on with the files that have arrived since.
    """
    marked = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    # a document without id comes after all others with its text
    plain = docs.select(
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.unhex(F.sha2(text, 256)).alias("text_key"),
        failed_filters(text).alias("failing"), F.coalesce("source", F.lit("")).alias("part"))
    known = plain.join(marked, "id", "left").select(
        "text_key", "failing", "id", "part", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
    merged = known.mapInPandas(_merge_copies, "text_key binary, failing int, id long, part string, good int, toxic int, "
                                              "above boolean, number long")
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = merged.withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets)))
    changes = dealt.groupBy("bucket").transformWithStateInPandas(TextHolders(), COUNTS, "Append", "None")
    with _settings(docs.sparkSession, STATE_SETTINGS):
        return (changes.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start())


def _outcomes(spark: SparkSession) -> DataFrame:
    """What happens to documents that fail a set of filters, at each step of each order: 32 x 600 rows."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    orders = ["".join(p) for p in permutations(FILTERS)]
    rows = []
    for failing in range(1 << len(FILTERS)):
        for order in orders:
            earlier = 0
            for step, name in enumerate(order, 1):
                fails, gone = bool(failing & bits[name]), bool(failing & earlier)
                # of the orders of the filters it fails, each filter comes first equally often
                first = len(orders) // failing.bit_count() if fails else 0
                rows.append((failing, order, step, int(not fails and not gone), int(fails and not gone),
                             int(fails and gone), int(failing == bits[name]), first))
                earlier |= bits[name]
    return spark.createDataFrame(pd.DataFrame(rows, columns=[
        "failing", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "shapley"]))


def audit_report(changes: DataFrame) -> DataFrame:
    """Effects of every filter at every step of every order, per part.

    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail the filter but went earlier; ``unique_fails`` fail no
    other filter.  ``good_lost`` and ``toxic_lost`` are the removed ones with
    that label, ``shapley`` is what the filter removes in all orders together.
    """
    counts = changes.groupBy("part", "failing", "good", "toxic").agg(F.sum("number").alias("number"))
    outcomes = _outcomes(changes.sparkSession).withColumns({"step": F.col("step").cast("int"), "failing": F.col("failing").cast("int")})
    number = F.col("number")
    sums = {c: F.col(c) * number for c in ("kept", "removed", "redundant", "unique_fails")}
    sums |= {"good_lost": F.col("removed") * F.col("good") * number, "toxic_lost": F.col("removed") * F.col("toxic") * number,
             "shapley": F.col("shapley") * number}
    return (counts.join(F.broadcast(outcomes), "failing").groupBy("part", "filter_order", "step")
            .agg(*(F.sum(value).alias(name) for name, value in sums.items())))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, reading as many files at a time as the cluster has cores."""
    docs = table(spark, data_dir, "documents")
    files = (spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", spark.sparkContext.defaultParallelism)
             .parquet(f"{data_dir}/{{documents.parquet}}"))
    out = fresh_dir(spark, "filter-audit")
    start_audit(files, table(spark, data_dir, "labels"), f"{out}/changes", f"{out}/checkpoint").awaitTermination()
    return audit_report(spark.read.schema(COUNTS).parquet(f"{out}/changes"))
