"""Group spelling variants: words that differ by one letter, by a trie over letter counts.

Each word is described by how often it holds the letters of ``LEVELS`` and by
its length. Such count vectors, read one level after the other, form a trie
whose leaves are the words. One inserted letter raises one count, one replaced
letter raises one and lowers another, so a depth-first search for the
neighbours of a word may spend one surplus and one deficit on its way down and
leaves every other branch. The words at the leaves that it reaches are compared
letter by letter.

The first levels divide the trie among tasks: a word lies in the part of its
own first counts and is looked up in all parts that one edit can lead to. Parts
with very many words are searched in slices, so no task holds more than a few
thousand words at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.llm.meeting import meet, whole_groups
from workledger.llm.storage import lower_ascii, stored

#: The letters whose counts are the levels of the trie; all others show in the word's length.
LEVELS = "entaiorhsucldgbfmp"
#: The levels that divide the trie among tasks, and the weights of their counts in a part's number. The
#: number is linear in the counts, so an edit always moves a word by one of ``STEPS``, however long it is.
PARTS = LEVELS[:4]
WEIGHTS = [1 << 7 * (i + 1) for i in range(len(PARTS))]
#: How an edit moves a word up: a letter more, or one letter for another.
STEPS = [0, 1, *(1 + w for w in WEIGHTS), *WEIGHTS, *(b - a for a, b in combinations(WEIGHTS, 2))]
LEAF_WORDS = 16
SLICE_ROWS = 20_000
WORD = "[a-zÀ-ÿ]+"


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: the runs of letters in all texts, A-Z in lower case, without short and rare ones.

    A null text holds no words.
    """
    words = F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(WORD), 0)).alias("word")
    counts = docs.select(words).where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _part(word: Column) -> Column:
    """The number of the trie's part that holds ``word``."""
    part = F.char_length(word).cast("bigint")
    for letter, weight in zip(PARTS, WEIGHTS):
        part += (F.char_length(word) - F.char_length(F.replace(word, F.lit(letter)))) * F.lit(weight).cast("bigint")
    return part


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """One row for each word, whose row in ``letters`` holds its code points, and one column for each level of the trie."""
    return np.stack([(letters == ord(level)).sum(1, dtype=np.int32) for level in LEVELS], axis=1)


def reached_leaves(homes: np.ndarray, visitors: np.ndarray, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search of the trie of ``homes`` for all ``visitors`` at once: places at each leaf, and who got there.

    On its way a visitor may meet one count above its own and ``fewer`` below.
    """
    order = np.lexsort(homes.T[::-1])
    homes = homes[order]
    unspent = np.zeros(len(visitors), np.int32)
    branches = [(0, len(homes), 0, np.arange(len(visitors)), unspent, unspent)]
    while branches:
        first, end, level, who, surplus, deficit = branches.pop()
        if end - first <= LEAF_WORDS or level == homes.shape[1]:
            yield order[first:end], who
            continue
        counts, own = homes[first:end, level], visitors[who, level]
        cuts = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), end - first]
        for a, b in zip(cuts, cuts[1:]):
            step = counts[a] - own
            more, less = surplus + np.maximum(step, 0), deficit - np.minimum(step, 0)
            within = (more <= 1) & (less <= fewer)
            if within.any():
                branches.append((first + a, first + b, level + 1, who[within], more[within], less[within]))


def one_edit_apart(homes: np.ndarray, visitors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs that one edit parts; the words are rows of letters, ``homes`` as long or one longer."""
    length = visitors.shape[1]
    if homes.shape[1] == length:
        return np.nonzero((homes[:, None] != visitors[None]).sum(2) == 1)
    # The letters before the inserted one agree in place, those after it one place on.
    before = np.logical_and.accumulate(homes[:, None, :-1] == visitors[None], axis=2).sum(2)
    after = np.logical_and.accumulate((homes[:, None, 1:] == visitors[None])[:, :, ::-1], axis=2).sum(2)
    return np.nonzero(before + after >= length)


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.array(words, f"U{max(length, 1)}").view(np.uint32).reshape(len(words), -1)[:, :length]


def _near_in(words: np.ndarray, homes: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all near pairs of ``visitors`` and ``homes``, which are as long or one letter longer.

    Both are places in the object array ``words``.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[homes]).tolist():
        longer = homes[lengths[homes] == length]
        letters = _letters(words[longer].tolist(), length)
        trie = letter_counts(letters)
        for gap in (0, 1):
            shorter = visitors[lengths[visitors] == length - gap]
            if not len(shorter):
                continue
            own = _letters(words[shorter].tolist(), length - gap)
            for leaf, who in reached_leaves(trie, letter_counts(own), 1 - gap):
                # Long words are compared with fewer others at once.
                step = max(1, 4_000_000 // (len(leaf) * length))
                for start in range(0, len(who), step):
                    some = who[start:start + step]
                    a, b = one_edit_apart(letters[leaf], own[some])
                    yield shorter[some[b]], longer[leaf[a]]


def _near_in_group(group: pd.DataFrame) -> pd.DataFrame:
    """The near pairs that one group of rows holds; in a group of two slices, only those between the slices."""
    words, counts, at_home = group["word"].to_numpy(), group["n"].to_numpy(), group["step"].to_numpy() == 0
    if group["crossing"].iloc[0]:
        slices = group["slice"].to_numpy()
        sides = [(at_home & (slices == part), slices != part) for part in np.unique(slices)]
    else:
        sides = [(at_home, np.ones(len(words), bool))]
    found = [pair for homes, visitors in sides for pair in _near_in(words, np.flatnonzero(homes), np.flatnonzero(visitors))]
    word, near = map(np.concatenate, zip(*found)) if found else (np.empty(0, int),) * 2
    # Words of one part find each other twice.
    once = ~at_home[word] | (words[word] < words[near])
    word, near = word[once], near[once]
    return pd.DataFrame({"word": words[word], "n": counts[word], "near": words[near], "near_n": counts[near]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two of the distinct ``words`` that one edit parts, both ways round.

    An edit inserts, deletes or replaces one code point.
    """
    homes = words.select("word", "n", _part(F.col("word")).alias("home"))
    visits = homes.select("word", "n", "home", F.explode(F.array(*map(F.lit, STEPS))).alias("step")).select(
        "word", "n", "step", (F.col("home") + F.col("step")).alias("part"))
    inhabited = visits.join(homes.select(F.col("home").alias("part")).distinct(), "part", "left_semi")

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames):
            for _, group in frame.groupby("meeting", sort=False):
                yield _near_in_group(group)

    pairs = meet(inhabited, "part", "word", SLICE_ROWS).select(
        "meeting", "slice", "crossing", "word", "n", "step").mapInPandas(
        search, "word string, n long, near string, near_n long")
    pairs = stored(pairs, "near-words")
    return pairs.unionByName(pairs.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each of the distinct ``words`` with the form that it is a variant of.

    ``words`` has ``word`` and its count ``n``. The form is the commonest near
    word, the first in code-point order among equals, if it is at least twice as
    common; ``form_n`` is its count, ``n_near`` the number of near words and
    ``root`` the word at which the forms' own forms end. Without a form, ``form``
    and ``form_n`` are null and the word is its own root.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= 2 * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """``(word, root)`` of all words with a form. Each pass doubles the steps taken; counts double with each, so few are needed."""
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        links = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return links
