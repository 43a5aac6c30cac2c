"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits a pre-token into the pieces with the largest summed
score. The best score of a text's first n characters does not depend on what
follows, so all pre-tokens that start alike share it. Distinct pre-tokens are put
into a trie; every node is scored once, from its ancestors, whatever number of
words pass through it, and keeps the token count of the best split.

A vocabulary file gives its pieces in order of frequency. Their scores follow from
that order by Zipf's law: the piece of rank r has a log probability of
-log(r + 2.7), up to a constant.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

WORD_START = "▁"
# Nodes and words that a task keeps before it starts afresh (about 250 and 130 bytes
# each), and the letters of a word that become nodes; pieces are shorter.
MAX_NODES = 300_000
MAX_WORDS = 600_000
KEPT_LETTERS = 40


def read_pieces(model_path: str) -> dict[str, float]:
    """Piece -> score of a SentencePiece model file; control and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=model.get_score, reverse=True)
    return {model.id_to_piece(i): -math.log(rank + 2.7) for rank, i in enumerate(pieces, 1)}


class PrefixTrie(dict):
    """Token counts of words, each found when it is first asked for.

    Behind them stands a trie with the best score and the token count of every prefix
    of these words. Nodes are addressed by their prefix, without the word-start mark that every word
    has before it. A character that no piece covers becomes one token per UTF-8 byte,
    at a score below that of any piece. Of equally good splits the one with fewer
    tokens counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self.first = {piece[1:]: score for piece, score in pieces.items() if piece[0] == WORD_START}
        self.inner = {piece: score for piece, score in pieces.items() if piece[0] != WORD_START}
        self.endings = {piece[i:] for piece in self.inner for i in range(len(piece))}
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        mark = self.first.pop("", None)
        self.root = (mark, 1) if mark is not None else (3 * self.unknown, 3)
        self.nodes: dict[str, tuple[float, int]] = {"": self.root}

    def __missing__(self, word: str) -> int:
        """Count the tokens of a new word. What it shares with earlier words is not scored again."""
        if len(self.nodes) > MAX_NODES:
            self.nodes = {"": self.root}
        if len(self) > MAX_WORDS:
            self.clear()
        known = min(len(word), KEPT_LETTERS)
        while word[:known] not in self.nodes:
            known -= 1
        path = [self.nodes[word[:n]] for n in range(known + 1)]
        for end in range(known + 1, len(word) + 1):
            path.append(self._best(word, end, path))
            if end <= KEPT_LETTERS:
                self.nodes[word[:end]] = path[end]
        self[word] = path[-1][1]
        return path[-1][1]

    def _best(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        size = len(word[end - 1].encode())
        score, tokens = path[end - 1][0] + size * self.unknown, path[end - 1][1] + size
        if end <= KEPT_LETTERS and (whole := self.first.get(word[:end])) is not None:
            score, tokens = whole, 1
        start, inner, endings = end - 1, self.inner, self.endings
        while start >= 0 and (piece := word[start:end]) in endings:
            if piece in inner:
                before, count = path[start]
                total = before + inner[piece]
                if total > score or (total == score and count + 1 < tokens):
                    score, tokens = total, count + 1
            start -= 1
        return score, tokens


def token_counter(spark: SparkSession, pieces: dict[str, float]):
    """A column function that counts the tokens of whole texts.

    Pre-tokens are runs without white space, each with a word-start mark before it.
    A NULL text has no tokens.
    """
    shared = spark.sparkContext.broadcast({"pieces": pieces})

    @arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        held = shared.value  # one object per Python worker, so later tasks go on with the same trie
        if "trie" not in held:
            held["trie"] = PrefixTrie(held["pieces"])
        trie = held["trie"]
        counts = [sum(map(trie.__getitem__, (text or "").split())) for text in texts.to_pylist()]
        return pa.array(counts, pa.int64())

    return count


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Per document: doc_id and n_tokens. Repeated rows and NULL ids are kept, other columns ignored."""
    return docs.select("doc_id", token_counter(docs.sparkSession, pieces)("text").alias("n_tokens"))
