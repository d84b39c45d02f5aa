"""Token counts under a unigram vocabulary, without tokenizing texts.

A unigram tokenizer cuts every word into the pieces with the greatest sum of
log probabilities (Kudo, "Subword Regularization", 2018). The best score of a
word's first i characters depends on those characters alone. Distinct words
therefore go into a trie: each node holds the best score and the number of
pieces of its prefix, worked out once for all words that share it, and a
document's count is the sum over its words. A worker keeps its trie for all
texts it reads, so common words cost one lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the start of a word in the vocabulary.
START = "▁"


@lru_cache(maxsize=2)
def ranked_scores(model_path: str) -> dict[str, float]:
    """Log probabilities for the pieces of a sentencepiece model file.

    Piece number r (from 1, control and byte pieces left out) gets a share of
    1 / r of all use: Zipf's law, as the file orders pieces by frequency.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class PieceTrie:
    """Piece counts of words, shared by prefix.

    A character that no piece covers costs one piece for each of its UTF-8
    bytes, at a score below every piece's. Equal scores go to fewer pieces.
    The trie starts anew beyond ``max_nodes`` nodes, which bounds its memory
    and changes no count.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = 1_200_000):
        # Every ending of a piece, with the score of those that are pieces.
        self.endings = {piece[at:]: None for piece in scores for at in range(len(piece))} | scores
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.max_nodes = max_nodes
        self.counts: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.counts.clear()
        self.root: tuple = (0.0, 0, {})
        self.nodes = 0

    def best_cut(self, word: str, end: int, path: list[tuple]) -> tuple[float, int]:
        """The best score of ``word[:end]`` and its pieces; ``path`` ends with the nodes before it."""
        endings, best, fewest = self.endings, None, 0
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            own = endings.get(word[start:end], False)
            if own is False:
                break  # no longer piece ends here either
            if own is not None:
                before = path[start - end]
                score, pieces = before[0] + own, before[1] + 1
                if best is None or score > best or (score == best and pieces < fewest):
                    best, fewest = score, pieces
        if word[end - 1] not in self.scores:
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            score, pieces = path[-1][0] + size * self.byte_score, path[-1][1] + size
            if best is None or score > best:
                best, fewest = score, pieces
        return best, fewest

    def insert(self, word: str) -> int:
        """The number of pieces of ``word`` after the start mark, stored at its end."""
        if self.nodes > self.max_nodes:
            self.clear()
        marked = START + word
        node, path = self.root, [self.root]
        kept = len(word) <= 256  # longer words are worked out without storing their nodes
        for end, char in enumerate(marked, 1):
            child = node[2].get(char) if kept else None
            if child is None:
                child = (*self.best_cut(marked, end, path), {})
                if kept:
                    node[2][char] = child
                    self.nodes += 1
            path.append(child)
            if len(path) > 4096:
                del path[:-self.longest]  # a piece reaches no further back
            node = child
        if kept:
            self.counts[word] = node[1]
        return node[1]

    def count(self, text: str) -> int:
        """The number of pieces of a text's words."""
        counts, total = self.counts, 0
        for word in text.split():
            known = counts.get(word)
            total += self.insert(word) if known is None else known
        return total


@lru_cache(maxsize=2)
def worker_trie(model_path: str) -> PieceTrie:
    return PieceTrie(ranked_scores(model_path))


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_tokens)``: one row per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    what white space separates, each with the vocabulary's word-start mark
    before it. Null, empty and blank texts have 0 tokens. ``model_path`` names
    a sentencepiece model file that every executor can open.
    """
    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = worker_trie(model_path)
        for batch in texts:
            yield pd.Series([trie.count(t) if t else 0 for t in batch], dtype="int64")

    return docs.select("doc_id", count("text").alias("n_tokens"))
