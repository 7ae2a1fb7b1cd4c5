"""Operators on documents, against brute force, exact values and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from heatlens.llm import decontamination, language_id, simhash, token_counts, toxicity
from heatlens.llm.label_model import posterior_labels

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({k: F.lit(v) for k, v in columns.items()})


def plain_fingerprint(text):
    """The definition, word by word and bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest index reachable over links of at most three bits."""
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_fingerprints_match_the_definition():
    for text in (None, "", " \n", "One", "one TWO", "a b c", "Ünï cödé\tand\vmore words", "x y " * 300, "A b c d e"):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [1024, 2])
def test_groups_match_brute_force(spark, crowd):
    """With a small crowd limit the links come from whole-fingerprint balls."""
    draw = random.Random(4)
    prints = [draw.getrandbits(64) for _ in range(12)]
    for _ in range(40):
        at = draw.choice(prints)
        prints.append(at ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))))
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "doc_id long, print long")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(table, "doc_id", crowd).collect()}
    assert [found[i] for i in range(len(prints))] == components(prints)


def test_one_document_of_each_group_stays(spark):
    long = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu " * 5
    docs = documents(spark, [long, long.upper(), "something else entirely here", None, "", long])
    docs = docs.unionByName(docs.where("doc_id = 2"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    item = [draw.choice(words) for _ in range(40)]
    clean = [draw.choice(words) for _ in range(300)]
    edited = list(item)
    for at in (3, 11, 19):
        edited[at] = "changed"
    del edited[30]
    edited.insert(7, "added")
    texts = [" ".join(clean), " ".join(clean[:50] + item + clean[50:]), " ".join(edited).upper() + "!", None, "",
             " ".join(item[:20] + clean[:60])]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 5}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def word_edits(item, passage) -> int:
    row = list(range(len(passage) + 1))
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(passage, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def test_closest_passage_matches_a_comparison_with_every_passage():
    draw = np.random.default_rng(1)
    for _ in range(30):
        item, words = draw.integers(0, 4, 6), draw.integers(0, 4, 12)
        every = ((word_edits(item, words[i:j]), i) for i in range(13) for j in range(i, 13))
        assert decontamination.closest_passage(item, words) == min(every)


def test_languages_on_held_out_documents(spark, tiny):
    found = language_id.document_languages(spark, tiny)
    truth = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_languages_of_odd_texts(spark):
    learned = [("the cat and the dog " * 9, "en"), ("der hund und die katze " * 9, "de"), (None, "en"), ("x", None)]
    model = language_id.fit_languages(spark.createDataFrame(learned, "text string, language string"))
    texts = ["the dog", "und der", None, "", "123 $$ !", "the cat " * 100_000]
    rows = language_id.identify_languages(documents(spark, texts, lang_pred="old"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.lang_score <= 1 for r in rows)
    nothing = language_id.fit_languages(spark.createDataFrame([], "text string, language string"))
    assert language_id.identify_languages(documents(spark, ["abc"]), nothing).first().lang_pred == "und"


def test_token_counts_are_the_best_segmentation(spark):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -2.2, "▁a": -2.1, "bab": -3.0, "▁ab": -4.9}

    def best(word):
        """Try every segmentation."""
        options = [(0.0, 0)] if not word else []
        for end in range(1, len(word) + 1):
            if word[:end] in pieces:
                options += [(pieces[word[:end]] + s, n + 1) for s, n in best(word[end:])]
        return [max(options)] if options else []

    words = ["a", "ab", "abab", "babab", "bbb", "ababab"]
    trie = token_counts.PrefixTrie(pieces)
    assert [trie.tokens(w) for w in words] == [best("▁" + w)[0][1] for w in words]
    rows = token_counts.count_tokens(documents(spark, ["a  ab\n", None, "", "é"]), pieces).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_tokens) for r in rows] == [(2, trie.tokens("a") + trie.tokens("ab")), (0, 0), (0, 0), (1, 3)]


def test_label_model_finds_the_reliable_voters():
    draw = np.random.default_rng(3)
    truth = draw.random(2000) < 0.2
    votes = np.column_stack([np.where(truth, draw.random(2000) < hit, draw.random(2000) < miss)
                             for hit, miss in ((0.7, 0.01), (0.6, 0.01), (0.6, 0.02), (0.3, 0.3))])
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]])
    found = posterior_labels(votes, np.where(votes[:, 0], 0.8, 0.1), np.ones(2000))
    assert ((found > 0.5) == truth).mean() > 0.95


def test_toxic_texts_are_told_from_clean_ones(spark):
    """Invented insults that share a beginning, one of them unseen."""
    draw = random.Random(6)
    filler = lambda: " ".join(draw.choice("calm river stone garden window letter music evening".split()) for _ in range(30))
    texts = [filler() + (f" grumblo{'abcdefgh'[i % 7]}t" if i % 4 == 0 else "") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    asked = [filler(), filler() + " grumblozz", None, ""]
    scores = [r.toxicity for r in toxicity.score_toxicity(documents(spark, asked), model).orderBy("doc_id").collect()]
    assert scores[1] >= toxicity.THRESHOLD and max(scores[0], scores[2], scores[3]) < toxicity.THRESHOLD
    alone = toxicity.fit_toxicity(documents(spark, texts), labels.where("toxic = 0"))
    assert toxicity.score_toxicity(documents(spark, [None]), alone).first().toxicity < 0.1
