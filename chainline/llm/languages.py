"""Label every word's language with a linear-chain conditional random field.

A word is described by the character n-grams that begin, fill and end it and by
itself (the lexicon).  The field adds learned transitions between the languages
of neighbouring words, so a text that switches languages keeps its parts apart,
and forward-backward gives each word's probabilities.  A text's language is the
one that most of its words have.

Features are hashed positions in one table of weights, computed for all
characters of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainline.llm.workers import vectorised

#: Words in a chain; longer texts are cut into several.
CHAIN_WORDS = 64
#: Characters that are labelled at once; bounds a worker's memory.
BLOCK_CHARS = 1_000_000
NGRAM_BITS, LEXICON_BITS = 16, 16
NO_LANGUAGE = "und"


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


@dataclass
class Words:
    """Words of several texts: features by character, and where words and texts begin."""

    ngrams: list[np.ndarray]  # for each letter its hashed 2-gram and its hashed 4-gram
    starts: np.ndarray   # index of each word's first letter
    lexicon: np.ndarray  # hashed whole words
    text: np.ndarray     # for each word the text it is from

    def __len__(self) -> int:
        return len(self.starts)


class Tokenizer:
    """Splits texts into words, runs of letters, and hashes their features."""

    def __init__(self):
        self.letters = _letters()

    def __call__(self, texts: Sequence[str]) -> Words:
        points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass") + bytes(4), dtype=np.uint32)
        letters = self.letters[points]
        is_letter = letters > 0
        at = np.flatnonzero(is_letter)
        starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        ends = np.cumsum([len(text) + 1 for text in texts])

        # An n-gram ends at its letter and reaches back into the gap before the word, so the first
        # n-grams of a word stand for its prefixes; the last letter also counts with the gap after it.
        two = np.zeros(len(letters), dtype=np.uint32)
        two[1:] = letters[1:] * np.uint32(0x9E3779B1) ^ letters[:-1] * np.uint32(0x85EBCA6B)
        two[:-1] += (letters[1:] == 0) * np.uint32(0xC2B2AE35)
        four = two * np.uint32(0x27D4EB2F)
        four[2:] ^= np.where(letters[1:-1] > 0, two[:-2], 0) * np.uint32(0x165667B1)
        shift = np.uint32(32 - NGRAM_BITS)
        ngrams = [(grams[at] * np.uint32(0x9E3779B1)) >> shift for grams in (two, four)]

        if len(starts):
            place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
            spread = (letters[at] + place.astype(np.uint32) * np.uint32(0x01000193)) * np.uint32(0x85EBCA6B)
            lexicon = np.add.reduceat((spread ^ spread >> np.uint32(15)) * np.uint32(0xC2B2AE35), starts, dtype=np.uint32)
            lexicon >>= np.uint32(32 - LEXICON_BITS)
        else:
            lexicon = np.zeros(0, np.uint32)
        return Words(ngrams, starts, lexicon, np.searchsorted(ends, at[starts], side="right"))


@lru_cache(maxsize=1)
def tokenizer() -> Tokenizer:
    return Tokenizer()


@dataclass
class LanguageField:
    """The fitted field: a row of weights for each feature, a column for each language."""

    languages: list[str]
    ngram_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Each word's score for each language, before its neighbours count."""
        if not len(words):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        by_letter = sum(self.ngram_weights.take(grams, axis=0) for grams in words.ngrams)
        return np.add.reduceat(by_letter, words.starts, axis=0) + self.lexicon_weights[words.lexicon]


def chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its chain and its place there; a chain is up to ``CHAIN_WORDS`` words of one text."""
    if not len(text):
        return text, text
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    place %= CHAIN_WORDS
    return np.cumsum(place == 0) - 1, place


def forward_backward(scores: np.ndarray, transitions: np.ndarray, chain: np.ndarray, place: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's probabilities, and with ``pairs`` the expected transitions summed over all chains.

    All chains take each step together.
    """
    n_chains, size = chain[-1] + 1, scores.shape[1]
    order = np.argsort(-np.bincount(chain), kind="stable")  # long chains first, so that those at work stand together
    rank = np.empty(n_chains, dtype=np.int64)
    rank[order] = np.arange(n_chains)
    steps = int(place.max()) + 1
    counts = np.bincount(place, minlength=steps)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64) + 1e-30
    grid = np.ones((steps, n_chains, size))
    grid[place, rank[chain]] = local
    move = np.exp(transitions.astype(np.float64))
    ahead, behind = np.empty_like(grid), np.ones_like(grid)
    ahead[0] = grid[0] / grid[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (ahead[t - 1, :counts[t]] @ move) * grid[t, :counts[t]]
        ahead[t, :counts[t]] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        now = (grid[t + 1, :counts[t + 1]] * behind[t + 1, :counts[t + 1]]) @ move.T
        behind[t, :counts[t + 1]] = now / now.sum(axis=1, keepdims=True)
    both = ahead[place, rank[chain]] * behind[place, rank[chain]]
    expected = None
    if pairs:
        expected = np.zeros_like(move)
        for t in range(1, steps):
            k = counts[t]
            joint = ahead[t - 1, :k, :, None] * move * (grid[t, :k] * behind[t, :k])[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return both / both.sum(axis=1, keepdims=True), expected


def fit_field(texts: Sequence[str], languages: Sequence[str], epochs: int = 4, seed: int = 5,
              rate: float = 0.1, decay: float = 1e-6) -> LanguageField:
    """Fit the field to texts of one language each, by AdaGrad on the chains' likelihood.

    Pieces of the texts are strung together in random order, so that chains switch
    languages and the transitions are learned along with the words.
    """
    names = sorted(set(languages))
    rng, tokenize = np.random.default_rng(seed), tokenizer()
    pieces = []
    for text, language in zip(texts, languages):
        words = text.split()
        at = 0
        while at < len(words):
            length = int(rng.integers(8, 80))
            pieces.append((" ".join(words[at:at + length]), names.index(language)))
            at += length
    size = len(names)
    field = LanguageField(names, np.zeros((1 << NGRAM_BITS, size), np.float32),
                          np.zeros((1 << LEXICON_BITS, size), np.float32), np.zeros((size, size)))
    tables = (field.ngram_weights, field.lexicon_weights, field.transitions)
    squares = [np.full(table.shape, 1e-6, dtype=table.dtype) for table in tables]
    for _ in range(epochs):
        rng.shuffle(pieces)
        for at in range(0, len(pieces), 512):
            batch = pieces[at:at + 512]
            words = tokenize([text for text, _ in batch])
            if not len(words):
                continue
            truth = np.array([label for _, label in batch])[words.text]
            chain, place = chains(words.text // 8)  # eight pieces make one code-switched text
            found, expected = forward_backward(field.scores(words), field.transitions, chain, place, pairs=True)
            miss = np.eye(size)[truth] - found
            by_letter = np.repeat(miss, np.diff(np.append(words.starts, len(words.ngrams[0]))), axis=0)
            ngrams = np.stack([sum(np.bincount(grams, by_letter[:, j], 1 << NGRAM_BITS) for grams in words.ngrams)
                               for j in range(size)], axis=1)
            lexicon = np.stack([np.bincount(words.lexicon, miss[:, j], 1 << LEXICON_BITS) for j in range(size)], axis=1)
            seen = np.zeros((size, size))
            follows = np.flatnonzero(place > 0)
            np.add.at(seen, (truth[follows - 1], truth[follows]), 1)
            for table, square, gradient in zip(tables, squares, (ngrams, lexicon, seen - expected)):
                gradient = gradient / len(words) - decay * table
                square += gradient**2
                table += (rate * gradient / np.sqrt(square)).astype(table.dtype)
    return field


def training_sample(labelled: DataFrame, rows: int = 2000, max_chars: int = 20_000) -> tuple[list[str], list[str]]:
    """Texts and languages to fit on: up to ``rows`` labelled rows, the same ones in every run.

    The bound holds for the fit alone.  Rows without text or language and texts over
    ``max_chars`` characters aren't drawn.
    """
    drawn = (labelled.where("lang IS NOT NULL AND text IS NOT NULL").where(F.length("text") <= max_chars)
             .select("text", "lang").orderBy(F.xxhash64("text"), "lang").limit(rows).collect())
    return [row.text for row in drawn], [row.lang for row in drawn]


def _blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and their texts, about ``BLOCK_CHARS`` at a time; a long text comes in several parts."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            end = at + BLOCK_CHARS
            if end < len(text) and (gap := text.rfind(" ", at + 1, end)) > 0:
                end = gap
            rows.append(row)
            parts.append(text[at:end])
            size += len(parts[-1])
            at = end
            if size >= BLOCK_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def language(text: Column, field: LanguageField) -> Column:
    """A struct ``lang_pred, score``: the language of most of a text's words and its share of them.

    Every word of the text counts, by its probabilities.  Text that is null or has no
    letter is ``und`` with score 0.  Of languages that tie the first by name is taken.
    """
    def labelled(texts: pd.Series) -> pd.DataFrame:
        votes = np.zeros((len(texts), len(field.languages)))
        for rows, parts in _blocks(texts):
            words = tokenizer()(parts)
            if len(words) and field.languages:
                chain, place = chains(words.text)
                found, _ = forward_backward(field.scores(words), field.transitions, chain, place)
                own = np.array(rows)[words.text]
                for j in range(votes.shape[1]):
                    votes[:, j] += np.bincount(own, found[:, j], len(texts))
        total = votes.sum(axis=1)
        names = np.array([*field.languages, NO_LANGUAGE], dtype=object)
        best = np.where(total > 0, votes.argmax(axis=1) if len(field.languages) else 0, len(field.languages))
        score = np.divide(votes.max(axis=1, initial=0), total, out=np.zeros(len(texts)), where=total > 0)
        return pd.DataFrame({"lang_pred": names[best], "score": np.clip(score, 0, 1)})

    return vectorised(labelled, "lang_pred string, score double")(text)
