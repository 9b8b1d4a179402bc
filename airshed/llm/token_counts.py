"""Token counts of texts under a unigram vocabulary, scored once per shared word prefix."""

from __future__ import annotations

import math
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# A worker starts a new trie when this many prefixes are held.
TRIE_LIMIT = 500_000
# Log-probability of one byte of a character that no piece holds.
BYTE_SCORE = -25.0


class PrefixTrie:
    """Best segmentation of every inserted word, shared between words by prefix.

    Each node stands for one prefix and holds its forward score, the highest
    sum of piece scores that spells it, and the number of pieces in it.  A
    word's node is its terminal: the count there is the word's token count.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.children: dict[tuple[int, str], int] = {}
        self.forward = [0.0]
        self.pieces = [0]

    def count(self, word: str) -> int:
        path = [0]
        for end, char in enumerate(word, 1):
            node = self.children.get((path[-1], char))
            if node is None:
                node = self.children[path[-1], char] = len(self.forward)
                self._score(word, end, path)
            path.append(node)
        return self.pieces[path[-1]]

    def _score(self, word: str, end: int, path: list[int]) -> None:
        size = len(word[end - 1].encode("utf-8", "replace"))
        best, pieces = self.forward[path[-1]] + BYTE_SCORE * size, self.pieces[path[-1]] + size
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(word[start:end])
            if score is not None:
                total = self.forward[path[start]] + score
                if total > best or total == best and self.pieces[path[start]] + 1 < pieces:
                    best, pieces = total, self.pieces[path[start]] + 1
        self.forward.append(best)
        self.pieces.append(pieces)


@lru_cache(maxsize=2)
def piece_scores(model_path: str) -> dict[str, float]:
    """Pieces of a vocabulary with their log-probabilities.

    The file orders pieces by rank and holds no probabilities, so they follow
    Zipf's law: a piece's probability falls with one over its rank.
    """
    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    norm = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - norm for rank, i in enumerate(plain, 1)}


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens in a text; 0 for a null or blank one.

    Words are separated by white space and marked with a leading U+2581 as in
    the vocabulary.  Distinct words go through the trie once per worker.
    """
    tries: list[PrefixTrie] = []
    known: dict[str, int] = {}

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        out = []
        for value in texts:
            if not tries or len(tries[0].forward) > TRIE_LIMIT:
                tries[:] = [PrefixTrie(piece_scores(model_path))]
                known.clear()
            tokens = (value or "").split()
            for word in set(tokens).difference(known):
                known[word] = tries[0].count("▁" + word)
            out.append(sum(map(known.__getitem__, tokens)))
        return pd.Series(out, dtype="int64")

    return compute(text)
