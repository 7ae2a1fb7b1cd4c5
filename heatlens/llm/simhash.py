"""Near-duplicate groups from SimHash fingerprints.

The fingerprint of a text has 64 bits; each is the majority vote of the
hashes of the text's word shingles.  Texts whose fingerprints differ in at
most three bits are linked, and linked texts form groups.

Fingerprints meet in the middle.  If two differ in at most three bits, then in
one of their halves they differ in at most one bit.  So every fingerprint emits
both halves with all their variants in which one zero bit is set, and the
rows are shuffled on the variants.  Halves that differ in one bit meet
where the lower one sets it; equal halves meet as they are.  Fingerprints
that meet are compared in full.

Copies are merged first, so each fingerprint takes part once.  Where very many
fingerprints share a variant, comparing them all would cost the square of
their number.  These are linked through balls of whole fingerprints instead:
each emits every variant up to two bits away, and those that meet at a variant
are tied to one that is at most one bit from it.  At most 2081 fingerprints
can meet there, and no pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatlens.llm.row_marks import position, repeat_rows, with_positions
from heatlens.llm.storage import table
from heatlens.operators.components import connected_components
from heatlens.sources.stored import written

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
CROWD = 1024
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SHINGLE_SLICE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased.

    Words are separated by ASCII white space.  A text with fewer words than a
    shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    # bytes.split() without an argument splits on exactly the six ASCII white space characters
    parts = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    first = min(words, len(parts)) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(parts) - first].tolist()
    stops = ends[first:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLE_SLICE):
        part = slice(at, at + SHINGLE_SLICE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], stops[part], strict=True)], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed longs."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def _half_variants(print_: Column) -> Column:
    """Both 32-bit halves, each as it is and with every zero bit set in turn.

    Bit 32 of a variant tells the halves apart.
    """
    halves = F.array(F.shiftrightunsigned(print_, 32), print_.bitwiseAND((1 << 32) - 1).bitwiseOR(1 << 32))
    flips = F.array(F.lit(0), *(F.lit(1 << b) for b in range(32))).cast("array<bigint>")
    return F.flatten(F.transform(halves, lambda half: F.transform(
        F.filter(flips, lambda bit: half.bitwiseAND(bit) == 0), lambda bit: half.bitwiseOR(bit))))


def _compare(batches: Iterator[pd.DataFrame], crowd: int) -> Iterator[pd.DataFrame]:
    """Links among fingerprints that meet at a variant, from rows sorted by variant.

    A run of equal variants may go on in the next batch.  Members of a run
    that grows beyond ``crowd`` are passed on with a null partner.
    """
    held = np.zeros((0, 2), np.int64)
    crowded = None
    for batch in batches:
        rows = np.concatenate([held, batch[["variant", "print"]].to_numpy(np.int64)])
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(rows[:, 0])) + 1, [len(rows)]])
        last = len(cuts) - 2
        for run in np.flatnonzero(np.diff(cuts) > 1):
            members = rows[cuts[run]:cuts[run + 1], 1]
            if len(members) > crowd or rows[cuts[run], 0] == crowded:
                crowded = rows[cuts[run], 0]
                yield pd.DataFrame({"src": members, "dst": pd.array([None] * len(members), "Int64")})
            elif run != last:
                yield _links(members)
        if rows[-1, 0] == crowded:
            # the crowd is passed on; one row is kept so that the next batch knows the variant goes on
            held = rows[-1:]
        else:
            held = rows[cuts[last]:]
    if len(held) > 1:
        yield _links(held[:, 1])


def _links(members: np.ndarray) -> pd.DataFrame:
    """Pairs of a run that differ in few bits."""
    left, right = np.triu_indices(len(members), 1)
    differing = np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
    near = differing <= MOST_BITS
    return pd.DataFrame({"src": members[left[near]], "dst": pd.array(members[right[near]], "Int64")})


def _ball(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every variant of a fingerprint up to two bits away, with its distance."""
    one = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
    left, right = np.triu_indices(64, 1)
    flips = np.concatenate([[np.uint64(0)], one, one[left] | one[right]])
    far = np.repeat([0, 1, 2], [1, 64, len(left)])
    for batch in batches:
        for part in np.array_split(batch["print"].to_numpy(np.int64), len(batch) // 256 + 1):
            around = part.view(np.uint64)[:, None] ^ flips
            yield pd.DataFrame({"variant": around.ravel().view(np.int64), "print": np.repeat(part, len(flips)),
                                "far": np.tile(far, len(part))})


def near_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``src``, ``dst`` that connect all distinct fingerprints within three bits.

    ``prints`` has a column ``print`` without repeats.  Not every near pair is
    listed, but any two near fingerprints are connected by listed links, each
    of which is itself a near pair.  Variants that more than ``crowd``
    fingerprints share are linked through balls.
    """
    variants = prints.select("print", F.explode(_half_variants(F.col("print"))).alias("variant"))
    met = (variants.repartition("variant").sortWithinPartitions("variant")
           .mapInPandas(lambda batches: _compare(batches, crowd), "src long, dst long"))
    met = written(met, "simhash-links")
    crowded = met.where("dst is null").select(F.col("src").alias("print")).distinct()
    ball = crowded.mapInPandas(_ball, "variant long, print long, far int")
    hub = F.min(F.when(F.col("far") < 2, F.col("print"))).over(Window.partitionBy("variant"))
    tied = ball.select(F.col("print").alias("src"), hub.alias("dst")).where("src != dst")
    return met.where("dst is not null").unionByName(tied).distinct()


def near_duplicate_groups(prints: DataFrame, key: str = "doc_id", crowd: int = CROWD) -> DataFrame:
    """Add ``component_id`` to rows that have a ``print``.

    It is the smallest key among all rows that links lead to, the row itself
    included; rows with equal fingerprints are linked.  It is null only where
    no row of the group has a key.  ``prints`` is read several times and
    should be a stored table.
    """
    owners = written(prints.groupBy("print").agg(F.min(key).alias("owner")), "simhash-prints")
    links = written(near_links(owners.select("print"), crowd), "simhash-near")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("id", "print")
    linked = groups.join(owners, "print")
    smallest = linked.groupBy("component").agg(F.min("owner").alias("smallest"))
    named = written(linked.join(smallest, "component").select("print", "smallest"), "simhash-groups")
    final = owners.join(named, "print", "left").select(
        "print", F.coalesce("smallest", "owner").alias("component_id"))
    return prints.drop("component_id").join(final, "print")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest key.

    Rows that share a key stay if one of them is kept, but only once where
    their texts are equal.  Rows without a key can't be told apart and stay.
    """
    docs = with_positions(docs)
    prints = written(docs.select(F.col(key).alias("key"), simhash(F.col(text)).alias("print"), F.xxhash64(text).alias("text_hash"),
                                 position().alias("at")), "document-prints")
    grouped = written(near_duplicate_groups(prints, "key"), "document-groups")
    texts = grouped.where("key is not null").groupBy("key", "print", "text_hash").agg(
        F.min("at").alias("at"), F.bool_or(F.col("key") == F.col("component_id")).alias("first"))
    kept = texts.join(texts.where("first").select("key").distinct(), "key", "left_semi").select("at")
    return repeat_rows(docs, kept.union(grouped.where("key is null").select("at")).withColumn("copies", F.lit(1)))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", simhash(F.col("text")).alias("print"))
    grouped = near_duplicate_groups(written(docs, "document-prints"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
