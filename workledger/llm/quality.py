"""Score the quality of texts without labelled examples.

Several simple labellers look at a text (symbols, capitals, repeated words,
...) and vote ``poor``, ``sound`` or abstain. None is right alone, and they
overlap. Expectation-maximisation over the vote patterns of all documents
estimates how often each labeller calls sound and poor texts poor, and from that the
probability that a text with a given pattern of votes is sound. These
probabilities then train a linear scorer on hashed features (byte trigrams and
ranges of the labellers' measures), which scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from workledger.llm.storage import hashed_sample, read_table

SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: From which value of its measure a labeller votes poor, and up to which it votes sound.
LABELLERS = {
    "symbols": (0.03, 0.01),            # symbols per byte
    "capitals": (0.4, 0.15),            # capitals among the ASCII letters
    "repeated_words": (0.2, 0.05),      # words that equal the one before
    "few_distinct_words": (0.6, 0.4),   # 1 - distinct words / words, within windows of WINDOW_WORDS words
    "repeated_lines": (0.4, 0.1),       # lines that stood before in the text
    "exclamations": (0.2, 0.05),        # exclamation marks per word
    "symbol_words": (0.2, 0.02),        # words that end with a symbol
}
POOR, SOUND, ABSTAIN = "p", "s", "-"
#: What separates words.
BLANKS = " \t\n\r\x0b\f"
HASH_BITS = 12
WINDOW_WORDS = 500
CHUNK_BYTES = 1 << 22
FEATURE = np.dtype([("place", "<u2"), ("value", "<f4")])


def measures(text: bytes) -> list[float]:
    """The value of each labeller's measure; ``text`` has at least one word."""
    words, lines = text.split(), text.split(b"\n")
    size, count = len(text), len(words)
    upper, lower = (size - len(text.translate(None, letters)) for letters in (UPPER, LOWER))
    distinct = sum(len(set(words[i:i + WINDOW_WORDS])) for i in range(0, count, WINDOW_WORDS))
    return [
        (size - len(text.translate(None, SYMBOLS))) / size,
        upper / max(upper + lower, 1),
        sum(map(eq, words, words[1:])) / count,
        1 - distinct / count,
        1 - len(set(lines)) / len(lines),
        text.count(b"!") / count,
        sum(text.count(mark) for mark in (b"% ", b"# ", b"& ", b"* ", b"$ ", b"| ", b"%\n", b"|\n")) / count,
    ]


def votes(values: list[float]) -> str:
    return "".join(POOR if v >= poor else SOUND if v <= sound else ABSTAIN
                   for v, (poor, sound) in zip(values, LABELLERS.values()))


def trigrams(text: bytes) -> np.ndarray:
    """Hashed places of all byte trigrams."""
    b = np.frombuffer(text, dtype=np.uint8).astype(np.uint16)
    mixed = b[:-2] * np.uint16(40503) + b[1:-1] * np.uint16(10007) + b[2:] * np.uint16(30011)
    return mixed >> np.uint16(16 - HASH_BITS)


def range_places(values: list[float]) -> np.ndarray:
    """Hashed places of the tenth, on a root scale, that each measure falls into."""
    tenth = np.minimum(np.sqrt(np.clip(values, 0, 1)) * 10, 9).astype(np.int64)
    return (1 << HASH_BITS) + np.arange(len(values)) * 10 + tenth


@dataclass
class VoteModel:
    """The share of sound texts, and how often each labeller that votes calls sound and poor texts poor."""

    sound_share: float
    false_alarms: np.ndarray
    detections: np.ndarray

    def sound_odds(self, patterns: list[str]) -> np.ndarray:
        """The probability that a text with each of the vote ``patterns`` is sound."""
        poor, sound = cast(patterns)
        logit = (np.log(self.sound_share / (1 - self.sound_share)) + poor @ np.log(self.false_alarms / self.detections)
                 + sound @ np.log((1 - self.false_alarms) / (1 - self.detections)))
        return 1 / (1 + np.exp(-logit))


#: What is believed before any vote is seen: nearly no sound text is called poor, and half of the poor ones are.
BELIEF = VoteModel(0.5, np.full(len(LABELLERS), 0.05), np.full(len(LABELLERS), 0.5))
#: What this belief weighs, as a share of a labeller's votes.
BELIEF_WEIGHT = 0.2


def cast(patterns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which labellers vote poor, and which sound, in each pattern."""
    letters = np.array([list(p) for p in patterns])
    return (letters == POOR).astype(float), (letters == SOUND).astype(float)


def estimate_labellers(patterns: list[str], counts: list[int], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation from the vote patterns and the number of documents with each.

    Whether a labeller votes is taken to say nothing by itself. Texts that several
    labellers call poor together show what poor texts are like; a labeller that
    calls texts poor which the others call sound loses its weight.
    """
    n, (poor, sound) = np.array(counts, dtype=float), cast(patterns)
    weight = BELIEF_WEIGHT * (n @ (poor + sound)) + 1
    model = BELIEF
    for _ in range(rounds):
        is_sound = n * model.sound_odds(patterns)
        is_poor = n - is_sound
        alarms = (is_sound @ poor + weight * BELIEF.false_alarms) / (is_sound @ (poor + sound) + weight)
        found = (is_poor @ poor + weight * BELIEF.detections) / (is_poor @ (poor + sound) + weight)
        # A vote for poor never speaks for a sound text.
        model = VoteModel((is_sound.sum() + 1) / (n.sum() + 2), alarms, np.maximum(found, alarms))
    return model


@dataclass
class Scorer:
    """A linear model over hashed features."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        """Between 0 (poor) and 1 (sound); 0 for a text without words."""
        if not text or not text.strip():
            return 0.0
        total = 0.0
        for start in range(0, max(len(text) - 2, 0), CHUNK_BYTES):
            total += float(self.weights[trigrams(text[start:start + CHUNK_BYTES + 2])].sum())
        logit = self.bias + total / max(len(text) - 2, 1) + float(self.weights[range_places(measures(text))].sum())
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def features(text: bytes) -> bytes:
    """The places and values of a text's features, as packed ``FEATURE`` records; their number is bounded."""
    counts = np.zeros(1 << HASH_BITS, dtype=np.int64)
    for start in range(0, max(len(text) - 2, 0), CHUNK_BYTES):
        counts += np.bincount(trigrams(text[start:start + CHUNK_BYTES + 2]), minlength=1 << HASH_BITS)
    grams, ranges = np.flatnonzero(counts), range_places(measures(text))
    found = np.ones(len(grams) + len(ranges), dtype=FEATURE)
    found["place"] = np.concatenate([grams, ranges])
    found["value"][:len(grams)] = counts[grams] / max(len(text) - 2, 1)
    return found.tobytes()


def train_scorer(examples: list[bytes], sound: np.ndarray, steps: int = 300) -> Scorer:
    """Logistic regression from ``features`` to the probabilities ``sound`` by gradient steps with momentum."""
    width = (1 << HASH_BITS) + 10 * len(LABELLERS)
    x = np.zeros((len(examples), width), dtype=np.float32)
    for row, example in zip(x, examples):
        found = np.frombuffer(example, dtype=FEATURE)
        row[found["place"]] = found["value"]
    weights, bias, speed, bias_speed = np.zeros(width, np.float32), 0.0, np.zeros(width, np.float32), 0.0
    for _ in range(steps):
        miss = sound - 1 / (1 + np.exp(-(x @ weights + bias)))
        speed = 0.9 * speed + (miss.astype(np.float32) @ x) / len(examples) - 1e-4 * weights
        bias_speed = 0.9 * bias_speed + miss.mean()
        weights, bias = weights + 0.5 * speed, bias + 0.5 * bias_speed
    return Scorer(weights, float(bias))


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(x.as_py()) for x in texts.cast(pa.large_binary())], pa.binary())


@F.arrow_udf(StringType())
def _vote_pattern(texts: pa.Array) -> pa.Array:
    return pa.array([votes(measures(t)) if t and t.strip() else None
                     for t in (x.as_py() for x in texts.cast(pa.large_binary()))], pa.string())


def vote_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How many texts have each pattern of ``votes``; null stands for texts without words.

    Texts without words are counted too: a filter on the patterns would make Spark measure every text twice.
    """
    return docs.select(_vote_pattern(text).alias("votes")).groupBy("votes").count()


def fit_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", train_docs: int = 3000) -> Scorer | None:
    """The scorer for ``docs``, or None if no text has a word.

    What each labeller's votes are worth comes from the votes on all documents. The
    scorer is trained on at most ``train_docs`` of those with a word, chosen by a hash of
    id and text; only their features reach Spark's driver, not their texts.
    """
    seen = [r for r in vote_counts(docs, text).collect() if r.votes is not None]
    if not seen:
        return None
    patterns, counts = zip(*((r[0], r[1]) for r in sorted(seen)))
    model = estimate_labellers(list(patterns), list(counts))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sample = hashed_sample(rows.where(F.ltrim("text", F.lit(BLANKS)) != ""), train_docs)
    examples = sample.repartition("text").select(_vote_pattern("text").alias("votes"), _features("text").alias("found")).collect()
    return train_scorer([bytes(e.found) for e in examples], model.sound_odds([e.votes for e in examples]))


def with_quality(docs: DataFrame, scorer: Scorer | None, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a score from 0 (poor) to 1 (sound) of each whole text as ``into``.

    Texts that are null or have no words score 0. Equal texts score the same. A
    column of ``docs`` that is called ``into`` is replaced.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.score(x.as_py()) if scorer else 0.0 for x in texts.cast(pa.large_binary())],
                        pa.float64())

    return docs.withColumn(into, scores(text))


def sound_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, columns unchanged."""
    row = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return with_quality(row, fit_quality(docs)).where(F.col("quality") >= least).select("row.*")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every stored document, and whether it passes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_quality(docs, fit_quality(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
