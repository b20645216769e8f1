"""Identify the languages of texts word by word with a linear-chain conditional random field.

Texts switch between languages, so every word gets a language of its own. A
word speaks for a language by its affixes, its character n-grams and the
lexicon of words seen in each language; learned transitions tie neighbouring
words together. Forward-backward gives each word's probabilities, and the
document takes the language with the largest share of its words.

Only whole documents are labelled, so the field is trained on sequences that
join short passages of documents in different languages: there, both the words
and the places where the language changes are known.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain as chain_of
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.storage import hashed_sample, read_table

UNDETERMINED = "und"
#: Letters of scripts that set no blanks between words: Chinese and Japanese, and those of Southeast Asia.
HAN_KANA = r"\u3041-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
SOUTHEAST = r"\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1780-\u17d3"
#: Runs of letters. Those without blanks are cut to about the length of words there, others after 24 letters, so that
#: every letter takes part and long runs weigh as much as the words that they hold.
WORD = rf"[^\W\d_{HAN_KANA}{SOUTHEAST}]{{1,24}}|[{HAN_KANA}]{{1,2}}|[{SOUTHEAST}]{{1,4}}"
WORDS, WORDS_AND_LINES = re.compile(WORD), re.compile(WORD + "|\n")
LINE_END = "\n"
HASH_BITS = 15
CACHED_WORDS = 200_000
BATCH_CHARS = 2 << 20


def words_of(text: str) -> list[str]:
    """The words in lower case, and a token for each line end, which closes a chain."""
    return WORDS_AND_LINES.findall(text.lower())


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed places of all features, word after word, and where each word's begin.

    The features are the n-grams of two and three characters, with marks for
    the word's start and end, and the prefix and suffix of three letters.
    """
    marked = [f"^{w}$" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(words))
    chars = np.frombuffer(("".join(marked) + "$$$").encode("utf-32-le"), dtype=np.uint32)
    begins, count = np.cumsum(sizes) - sizes, len(chars) - 3
    left = np.repeat(sizes, sizes) - (np.arange(count) - np.repeat(begins, sizes))
    grams, mixed = np.empty((count, 3), dtype=np.int64), chars[:count] * np.uint32(0x9E3779B1)
    for size in (2, 3, 4):
        mixed = (mixed ^ (mixed >> np.uint32(15)) ^ chars[size - 1:size - 1 + count]) * np.uint32(0x85EBCA6B)
        grams[:, size - 2] = mixed >> np.uint32(32 - HASH_BITS)
    whole = left == np.repeat(sizes, sizes)
    inside = np.stack([left >= 2, left >= 3, (left == 4) | (whole & (left > 4))], axis=1)
    return grams[inside], np.cumsum(np.add.reduceat(inside.sum(axis=1), begins)) - np.add.reduceat(
        inside.sum(axis=1), begins)


@dataclass
class ChainField:
    """Weights of the field. ``languages`` are in order; ``lexicon`` has each known word's log-odds."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, np.ndarray]
    _places: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def scores(self, words: list[str]) -> np.ndarray:
        """What each word alone says for each language: word x language."""
        unknown = np.zeros(len(self.languages))
        known = np.array([self.lexicon.get(w, unknown) for w in words])
        places, begins = word_features(words)
        return np.add.reduceat(self.weights[places], begins) + known

    def places(self, tokens: list[str]) -> np.ndarray:
        """Rows of ``_scores`` for ``tokens``; -1 for line ends. Caches what is new."""
        if self._scores is None or len(self._places) > CACHED_WORDS:
            self._places, self._scores = {LINE_END: -1}, np.zeros((0, len(self.languages)), np.float32)
        places = np.fromiter(map(self._places.get, tokens, repeat(-2)), np.int64, len(tokens))
        missing = np.flatnonzero(places == -2)
        if len(missing):
            absent = [tokens[i] for i in missing.tolist()]
            new = list(dict.fromkeys(absent))
            self._places.update(zip(new, range(len(self._scores), len(self._scores) + len(new))))
            parts = [self.scores(new[i:i + 50_000]) for i in range(0, len(new), 50_000)]
            self._scores = np.concatenate([self._scores, *parts]).astype(np.float32)
            places[missing] = np.fromiter(map(self._places.get, absent), np.int64, len(absent))
        return places

    def word_probabilities(self, places: np.ndarray) -> np.ndarray:
        """Each word's probabilities given its line. ``places`` has -1 after every line, the last one too."""
        ends = np.flatnonzero(places < 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        order = np.argsort(starts - ends, kind="stable")
        said = np.append(self._scores, np.zeros((1, len(self.languages)), np.float32), axis=0)[places]
        said = np.exp(said - said.max(axis=1, keepdims=True))
        forward, backward = forward_backward(said, np.exp(self.transitions), starts[order], (ends - starts)[order])
        return shares(forward * backward)


def shares(values: np.ndarray) -> np.ndarray:
    """``values`` over the sum of their row."""
    return values / (values @ np.ones((values.shape[1], values.shape[1]), values.dtype))


def forward_backward(said: np.ndarray, moves: np.ndarray, starts: np.ndarray,
                     lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words up to each one, and those after it, say for each language; both up to a factor.

    ``said`` and ``moves`` are exponentials of scores. The chains lie in
    ``said`` at ``starts``, the longest first, so those that go on after some
    step are always the first ones, and all of them take the step at once.
    """
    forward, backward = np.ones_like(said), np.ones_like(said)
    moves = moves.astype(said.dtype)
    longest = int(lengths[0]) if len(lengths) else 0
    going = np.searchsorted(-lengths, -np.arange(longest), side="left")
    state = None
    for step in range(longest):
        at = starts[:going[step]] + step
        state = shares(said[at] * (state[:len(at)] @ moves) if step else said[at])
        forward[at] = state
    for step in range(longest - 1, 0, -1):
        at = starts[:going[step]] + step
        backward[at - 1] = shares(said[at] * backward[at]) @ moves.T
    return forward, backward


def train_field(texts: list[tuple[str, str]], chains: int = 1000, chain_words: int = 32,
                steps: int = 40, seed: int = 0) -> ChainField | None:
    """The field for ``(text, language)`` examples; None if no example has a word."""
    split = [(WORDS.findall(text.lower()), lang) for text, lang in texts]
    split = [(words, lang) for words, lang in split if words]
    languages = sorted({lang for _, lang in split})
    if not languages:
        return None
    draw, count = np.random.default_rng(seed), len(languages)
    by_language = [[words for words, lang in split if lang == name] for name in languages]
    seen = [Counter(chain_of.from_iterable(docs)) for docs in by_language]
    sizes = np.array([sum(words.values()) for words in seen])
    common = [w for w, n in sum(seen, Counter()).items() if n >= 3]
    rates = (np.array([[words[w] for words in seen] for w in common]).reshape(-1, count) / sizes) * sizes.mean() + 1
    lexicon = dict(zip(common, np.log(rates / rates.mean(axis=1, keepdims=True))))
    chain, truth = [], []
    for _ in range(chains):
        words, labels = [], []
        while len(words) < chain_words:
            number = int(draw.integers(count))
            doc = by_language[number][int(draw.integers(len(by_language[number])))]
            start, size = int(draw.integers(len(doc))), int(draw.integers(4, chain_words))
            words += doc[start:start + size]
            labels += [number] * len(doc[start:start + size])
        chain.append(words[:chain_words])
        truth.append(labels[:chain_words])
    vocabulary = {w: i for i, w in enumerate(sorted({w for words in chain for w in words}))}
    at, label = np.array([[vocabulary[w] for w in words] for words in chain]).ravel(), np.array(truth)
    features, begins = word_features(list(vocabulary))
    repeats = np.diff(begins, append=len(features))
    known = np.array([lexicon.get(w, np.zeros(count)) for w in vocabulary])
    starts, lengths = np.arange(chains) * chain_words, np.full(chains, chain_words)
    moves_seen = np.bincount((label[:, :-1] * count + label[:, 1:]).ravel(), minlength=count ** 2).reshape(count, count)
    right = np.eye(count)[label.ravel()]
    within = np.flatnonzero(np.arange(len(at)) % chain_words)
    weights, transitions = np.zeros((1 << HASH_BITS, count)), np.zeros((count, count))
    slopes = [np.zeros_like(weights), np.zeros_like(transitions)]
    for _ in range(steps):
        said = (np.add.reduceat(weights[features], begins) + known)[at]
        said, moves = np.exp(said - said.max(axis=1, keepdims=True)), np.exp(transitions)
        forward, backward = forward_backward(said, moves, starts, lengths)
        miss = right - shares(forward * backward)
        by_word = [np.bincount(at, miss[:, k], len(vocabulary)) for k in range(count)]
        pull = np.stack([np.bincount(features, np.repeat(w, repeats), len(weights)) for w in by_word], axis=1)
        before, after = forward[within - 1], said[within] * backward[within]
        expected = moves * ((before / ((before @ moves) * after).sum(axis=1, keepdims=True)).T @ after)
        for values, slope, gradient in ((weights, slopes[0], pull - 0.05 * weights),
                                        (transitions, slopes[1], moves_seen - expected)):
            slope += gradient ** 2
            values += 0.3 * gradient / np.sqrt(slope + 1e-8)
    return ChainField(languages, weights.astype(np.float32), transitions, lexicon)


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    train_docs: int = 1500) -> ChainField | None:
    """The field learned from at most ``train_docs`` rows with a text and a language, chosen by a hash of the rows."""
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = hashed_sample(rows.where("text is not null and lang is not null"), train_docs)
    return train_field([(r.text, r.lang) for r in sample.collect()])


def _label(texts: list[str | None], model: ChainField) -> list[dict]:
    # Numerals such as one half or a Roman eight are word characters, but no letters.
    words = [[*words_of(text), LINE_END] if text and any(map(str.isalpha, text)) else [LINE_END] for text in texts]
    places = model.places([w for doc in words for w in doc])
    doc_of = np.repeat(np.arange(len(texts)), [len(doc) for doc in words])
    chances = model.word_probabilities(places)
    chances[places < 0] = 0
    totals = np.stack([np.bincount(doc_of, column, len(texts)) for column in chances.T], axis=1)
    counts = np.bincount(doc_of, places >= 0, len(texts)).astype(int)
    return [{"lang": model.languages[best] if n else UNDETERMINED, "score": float(min(total[best] / n, 1)) if n else 0.0,
             "n_words": int(n)} for best, total, n in zip(totals.argmax(axis=1), totals, counts)]


def with_language(docs: DataFrame, model: ChainField | None, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with the struct ``into`` of ``lang``, ``score`` and ``n_words``, from the whole text alone.

    ``score`` is the share of the text's words that speak for ``lang``, by
    their probabilities. A text that is null or has no letter is ``und`` with
    score 0; so is any text if nothing could be learned. Equal texts get equal
    results. A column of ``docs`` that is called ``into`` is replaced.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("n_words", pa.int64())])

    @F.arrow_udf("struct<lang: string, score: double, n_words: bigint>")
    def identify(texts: pa.Array) -> pa.Array:
        results, part, size = [], [], 0
        for text in texts:
            part.append(text.as_py())
            size += len(part[-1] or "")
            if size >= BATCH_CHARS:
                results += _label(part, model)
                part, size = [], 0
        return pa.array(results + _label(part, model) if part else results, kind)

    if model is None:
        return docs.withColumn(into, F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                                              F.lit(0).cast("bigint").alias("n_words")))
    return docs.withColumn(into, identify(text))


def in_known_language(docs: DataFrame, least_share: float = 1 / 3) -> DataFrame:
    """The rows of ``docs`` mostly in one of the languages that their labels name, columns unchanged.

    Texts without letters go, and so do those of which no language has
    ``least_share`` of the words. Without any labelled text all rows stay.
    """
    model = learn_languages(docs)
    if model is None:
        return docs
    row = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return with_language(row, model).where(F.col("language.score") >= least_share).select("row.*")


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, learned from three quarters of them.

    A quarter, by a checksum of the ids, is held out of the learning to measure
    how well it works on unseen texts.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = learn_languages(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.n_words")
