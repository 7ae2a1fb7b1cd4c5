"""Pack documents into training sequences of a fixed length.

Best-fit packing is planned over a histogram of lengths.  From the longest to
the shortest, pieces go where they leave the least space; pieces of one
length are alike, and so are sequences with the same content, so the planner
handles them by number.  Its work and the size of the plan depend on the
sequence length, never on the number of documents.

The plan gives, for every length, runs of slots.  The pieces of a length are
ranked, and the piece with rank r takes slot r.  Ranks come from the numbers
of pieces per length and hash bucket, so a length that many pieces share is
ranked by many tasks.  Only lengths, positions and checksums are shuffled.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatlens.llm.storage import table
from heatlens.sources.stored import written

SEQUENCE_LENGTH = 2048
END = np.uint32(0).tobytes()
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a task remembers.
MOST_WORDS = 250_000
#: Bytes of a text that are split into words at a time.
SLICE = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


class Run(NamedTuple):
    """Slots for pieces of one length: ``per`` in each of the sequences from ``sequence`` on."""

    length: int
    first_rank: int
    per: int
    sequence: int
    offset: int


def plan_slots(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[Run]:
    """Best-fit slots for ``histogram[length]`` pieces of every length, ordered by length and rank."""
    runs: list[Run] = []
    # sequences that are alike, by the space left: (first sequence, how many)
    alike: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left, space = 0, histogram[length], length
        while left:
            while space < capacity and not alike[space]:
                space += 1
            per = space // length
            if space == capacity:
                first, number = sequences, -(-left // per)
                sequences += number
            else:
                first, number = alike[space].pop()
            full = min(number, left // per)
            last = left - full * per if full < number else 0
            for start, many, each in ((first, full, per), (first + full, min(last, 1), last)):
                if many:
                    runs.append(Run(length, rank, each, start, capacity - space))
                    alike[space - each * length].append((start, many))
                    rank, left = rank + many * each, left - many * each
            used = full + min(last, 1)
            if used < number:
                alike[space].append((first + used, number - used))
    return sorted(runs)


def _words(text: str) -> Iterator[list[bytes]]:
    """The words of a text, slice by slice."""
    raw, start = text.encode("utf-8", "replace"), 0
    while start < len(raw):
        space = SPACE.search(raw, start + SLICE)
        end = space.start() if space else len(raw)
        # without an argument, split() splits on exactly the six ASCII white space characters
        yield raw[start:end].split()
        start = end


def token_pieces(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids of documents in pieces: key, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its ids and one id 0, which ends it; a null text is empty.
    Only documents above ``capacity`` are cut, and only their last piece is
    shorter.  The tokenizer must drop white space, as then a text's ids
    are those of its words, and a task tokenizes each word only once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    size = capacity * len(END)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, known = Tokenizer.from_str(shared.value), {}

        def ids_of(words: list[bytes]) -> bytes:
            if len(known) > MOST_WORDS:
                known.clear()
            fresh = list(set(words).difference(known))
            encoded = tokenizer.encode_batch_fast([w.decode() for w in fresh], add_special_tokens=False)
            known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(fresh, encoded, strict=True))
            return b"".join(map(known.__getitem__, words))

        for batch in batches:
            rows = []
            for name, content in zip(batch["key"], batch["text"], strict=True):
                ids = b"".join([*map(ids_of, _words(content or "")), END])
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    rows.append((name, piece, at // len(END), len(part) // len(END), zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {plain.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return plain.mapInPandas(cut, schema).withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0.  In each, pieces follow one another
    without gaps from offset 0.  Repeated rows are packed one by one; an
    empty table gives an empty result.
    """
    order = pieces.columns
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row, bucket = F.struct(*order).alias("row"), F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("bucket")
    dealt = written(pieces.select(row, F.col("length").alias("size"), bucket), "pieces")
    # at most one row per length and bucket
    counts = dealt.groupBy("size", "bucket").agg(F.count("*").alias("number"))
    earlier = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(counts.withColumn("before", F.coalesce(F.sum("number").over(earlier), F.lit(0))), "piece-counts")
    histogram = {r["size"]: r["number"] for r in starts.groupBy("size").agg(F.sum("number").alias("number")).collect()}
    runs = np.array(plan_slots(histogram, capacity), np.int64).reshape(-1, len(Run._fields))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def slot(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        at = np.empty(len(length), np.int64)
        for one in np.unique(length):
            low, high = np.searchsorted(runs[:, 0], [one, one + 1])
            same = length == one
            at[same] = low - 1 + np.searchsorted(runs[low:high, 1], rank[same], "right")
        _, first, per, sequence, offset = runs[at].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // per, "offset": offset + (rank - first) % per * length})

    inside = Window.partitionBy("size", "bucket").orderBy("row")
    ranked = (dealt.withColumn("inside", F.row_number().over(inside)).join(starts.drop("number"), ["size", "bucket"])
              .select("row", slot("size", F.col("before") + F.col("inside") - 1).alias("slot")))
    return ranked.select("row.*", "slot.*")


def packed_documents(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The sequence and offset of every piece of every document.

    ``tokenizer_file`` defaults to a file in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    return pack(token_pieces(table(spark, data_dir, "documents"), tokenizer))
