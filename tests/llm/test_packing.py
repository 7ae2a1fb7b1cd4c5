"""Packing into sequences, against plain best fit and whole-text tokenization.  All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from heatlens.llm.packing import TOKENIZER_FILE, _words, pack, packed_documents, plan_slots, token_pieces


def plain_best_fit(lengths, capacity):
    """Number of sequences when pieces are placed one by one, longest first, each where it fits best."""
    spaces = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, s in enumerate(spaces) if s >= length]
        if fitting:
            spaces[min(fitting, key=spaces.__getitem__)] -= length
        else:
            spaces.append(capacity - length)
    return len(spaces)


def check_layout(rows, capacity):
    """Pieces fill every sequence from 0 without gaps; returns the number of sequences."""
    ends = {}
    for sequence, offset, length in sorted(rows):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_best_fit_piece_by_piece(seed):
    draw = random.Random(seed)
    capacity = draw.choice([1, 7, 30, 100])
    lengths = [min(capacity, 1 + int(draw.expovariate(4 / capacity))) for _ in range(draw.randint(0, 300))]
    slots = []
    histogram = Counter(lengths)
    runs = plan_slots(histogram, capacity)
    for length, number in histogram.items():
        own = [r for r in runs if r.length == length]
        for rank in range(number):
            run = [r for r in own if r.first_rank <= rank][-1]
            at = rank - run.first_rank
            slots.append((run.sequence + at // run.per, run.offset + at % run.per * length, length))
    assert check_layout(slots, capacity) == plain_best_fit(lengths, capacity)


def test_plan_does_not_grow_with_the_number_of_pieces():
    counts = {length: 10**12 // length for length in range(1, 2049)}
    assert len(plan_slots(counts)) < 20_000


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_odd_documents_are_packed_whole(spark, tokenizer):
    texts = [None, "", " \n", "It's 1234 words!", "É́a ́b\x1cc d　e", "don't <|endoftext|>", "lorem Ipsum, " * 3000,
             "一二三" * 900, "same text", "same text"]
    rows = [(i if i else None, t, 1, 2, "x") for i, t in enumerate(texts)] + [(9, "same text", 1, 2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, key int, row string")
    found = pack(token_pieces(docs, tokenizer)).collect()
    plain, expected = Tokenizer.from_str(tokenizer), []
    for doc_id, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at:at + 2048], "<u4")
            expected.append((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    lengths = [r.length for r in found]
    assert check_layout([(r.sequence_id, r.offset, r.length) for r in found], 2048) == plain_best_fit(lengths, 2048)
    assert pack(token_pieces(docs.limit(0), tokenizer)).collect() == []


def test_words_of_long_texts_stay_whole():
    text = " ".join(f"wörd{i}" for i in range(400_000)) + "\n" + "x" * 3_000_000 + "\t"
    slices = list(_words(text))
    assert len(slices) > 3
    assert [w.decode() for words in slices for w in words] == text.split()


def test_all_documents_of_a_table(spark, tiny):
    found = packed_documents(spark, tiny)
    assert found.dtypes == [("doc_id", "bigint"), ("piece", "int"), ("start", "bigint"), ("length", "bigint"),
                            ("ids_crc32", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint")]
    rows = found.collect()
    sequences = check_layout([(r.sequence_id, r.offset, r.length) for r in rows], 2048)
    assert sequences == plain_best_fit([r.length for r in rows], 2048)
    assert len({r.doc_id for r in rows}) == spark.read.parquet(f"{tiny}/documents.parquet").count()
