"""Token counts under a unigram vocabulary.

A unigram tokenizer cuts each word into the pieces with the largest sum of log
probabilities.  The best sum for the first characters of a word does not
depend on the rest, so words that begin alike share the work: words go into a
trie, each node holds the best sum and number of pieces up to it, and only
nodes that a new word adds are computed.  The number at a word's last node is
its count.

Each task keeps its own trie while it reads texts, and starts a new one when
it has grown large.  Nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.llm.storage import table

MARK = "▁"
MOST_NODES = 800_000
#: How much less likely an unknown character is than the rarest piece.
UNKNOWN_PENALTY = 10.0
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and log probabilities of a SentencePiece model.

    Files made by pair merging hold merge ranks instead of probabilities.
    Merges are made in order of frequency, so ranks are turned into log
    probabilities by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    scores = np.array([model.get_score(i) for i in ids])
    if np.all(scores == np.round(scores)):
        scores = -np.log(scores.max() - scores + 2)
        scores -= np.log(np.exp(scores).sum())
    return dict(zip(map(model.id_to_piece, ids), scores.tolist(), strict=True))


class PrefixTrie:
    """Best segmentation of every beginning of the words seen so far."""

    def __init__(self, pieces: dict[str, float]) -> None:
        # every ending of a piece, so that looking back from a node can stop early; None where it is no piece itself
        self.endings = {p[i:]: None for p in pieces for i in range(len(p))} | pieces
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.children: dict[int, int] = {}
        self.best, self.count = [0.0], [0]
        self.terminal: dict[str, int] = {}

    def tokens(self, word: str) -> int:
        """Number of pieces of a word.

        A character that no piece holds counts as its UTF-8 bytes.
        """
        known = self.terminal.get(word)
        if known is None:
            if len(self.best) > MOST_NODES:
                self.clear()
            known = self.terminal[word] = self._insert(MARK + word)
        return known

    def _insert(self, word: str) -> int:
        children, best, count, endings = self.children, self.best, self.count, self.endings
        path, node = [0], 0
        for end, character in enumerate(word, 1):
            edge = node << 21 | ord(character)
            below = children.get(edge)
            if below is None:
                below = children[edge] = len(best)
                top, number = -np.inf, 0
                if endings.get(character) is None:
                    top, number = best[node] + self.unknown, count[node] + len(character.encode("utf-8", "surrogatepass"))
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    score = endings[piece]
                    if score is not None and (score := score + best[path[start]]) > top:
                        top, number = score, count[path[start]] + 1
                best.append(top)
                count.append(number)
            node = below
            path.append(node)
        return count[node]


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to documents.

    White space parts words and is part of no token but for the mark that
    begins a word.  Null and empty texts have no tokens.  Columns of ``docs``
    that bear one of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("struct<n_words:long,n_tokens:long>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = PrefixTrie(shared.value)
        for texts in batches:
            words = [(t or "").split() for t in texts]
            yield pd.DataFrame({"n_words": list(map(len, words)), "n_tokens": [sum(map(trie.tokens, w)) for w in words]}, dtype="int64")

    return docs.withColumn("_counts", count(F.col(text))).withColumns(
        {"n_words": F.col("_counts.n_words"), "n_tokens": F.col("_counts.n_tokens")}).drop("_counts")


def document_tokens(spark, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number of words and tokens of every document.

    ``vocabulary_file`` defaults to a file in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(path)).select("doc_id", "n_words", "n_tokens")
