"""The filter audit, against counting every order document by document.  All documents are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from heatlens.llm.filter_audit import COUNTS, audit_report, audited_filters, start_audit
from heatlens.session import fresh_dir

DOCS = "doc_id long, text string, source string, good int, bucket string"
LABELS = "doc_id long, quality int, toxic int, id string"


def plain_audit(docs, labels):
    """Apply the filters in every order, as they are defined."""
    infinite = float("inf")
    first = defaultdict(lambda: infinite)
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first[text or ""], infinite if doc_id is None else doc_id)
    fails, counts = [], Counter()
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
               "E": first[text] < (infinite if doc_id is None else doc_id)}
        quality, toxic = labels.get(doc_id, (0, 0))
        fails.append((source or "", {f for f in own if own[f]}, quality == 1, toxic == 1))
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, failed, good, toxic in fails:
            left = True
            for step, name in enumerate(order, 1):
                removed = left and name in failed
                redundant = not left and name in failed
                left = left and name not in failed
                values = {"kept": left, "removed": removed, "redundant": redundant, "unique_fails": failed == {name},
                          "good_lost": removed and good, "toxic_lost": removed and toxic}
                for column, value in values.items():
                    counts[part, order, step, column] += int(value)
                shapley[part, name] += int(removed)
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {(part, order, step, *(counts[part, order, step, c] for c in columns), shapley[part, order[step - 1]])
            for part in {f[0] for f in fails} for order in map("".join, permutations("ABCDE")) for step in range(1, 6)}


def made_up_documents(draw, number):
    """Documents that fail every mix of filters, with many copies, repeated ids and nulls."""
    texts = [None, "", " ", "Short One", "a#b", "UPPER " * 250, "low " * 250, " ".join(f"w{i}" for i in range(250)),
             " ".join(f"w{i}" for i in range(199)), " ".join(f"X{i}" for i in range(200)), "naïve $ " + "ö " * 300]
    ids = [*range(number), None, None, 3, 3]
    draw.shuffle(ids)
    return [(i, draw.choice(texts), draw.choice([None, "", "s1", "s2"]), 7, "x") for i in ids]


def test_counts_hold_after_every_arrival(spark):
    draw = random.Random(5)
    docs = made_up_documents(draw, 60)
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, 60, 2)}
    label_table = spark.createDataFrame([(i, *v, "x") for i, v in labels.items()] + [(None, 1, 1, "x")], LABELS)
    run = fresh_dir(spark, "audit-test")
    for start, upto in ((0, 30), (30, 64)):
        spark.createDataFrame(docs[start:upto], DOCS).repartition(2).write.mode("append").parquet(f"{run}/docs")
        stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", 1).parquet(f"{run}/docs")
        query = start_audit(stream, label_table, f"{run}/changes", f"{run}/checkpoint")
        query.awaitTermination()
        found = audit_report(spark.read.schema(COUNTS).parquet(f"{run}/changes")).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == plain_audit(docs[:upto], labels)


@pytest.mark.parametrize("rows", [0, 200])
def test_whole_table(spark, tiny, rows):
    folder = fresh_dir(spark, "audit-table")
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(rows)
    docs.coalesce(1).write.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{tiny}/labels.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    found = audited_filters(spark, folder)
    assert found.dtypes == [("part", "string"), ("filter_order", "string"), ("step", "int")] + [
        (c, "bigint") for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")]
    marks = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    expected = plain_audit([(r.doc_id, r.text, r.source) for r in docs.collect()], marks)
    assert set(map(tuple, found.collect())) == expected
