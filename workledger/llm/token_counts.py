"""Count the tokens that a byte-level BPE tokenizer makes of texts, mostly by lookup.

The tokenizer first cuts a text into pieces and then merges each piece's bytes
into tokens. For most pieces the outcome is known: every string of the
vocabulary is encoded once beforehand, and those that come out as one token
are counted by lookup. Only other pieces are merged, by the tokenizer itself,
and their counts are remembered for a while.
"""

from __future__ import annotations

import json
import os
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workledger.llm.storage import read_table

#: Letters and digits among the characters up to U+024F, and all characters that only the tokenizer
#: itself classifies: those beyond, and separators that are white space to some libraries alone.
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
UNUSUAL = re.compile("[\x1c-\x1f\x85ɐ-\U0010ffff]")
#: The pieces into which byte-level tokenizers of this kind cut a text.
PIECES = re.compile(rf" ?[{LETTERS}]+| ?[{DIGITS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s{LETTERS}{DIGITS}]+|\s+(?!\S)|\s+")
#: Between two words, where a piece always ends.
WORD_GAP = re.compile("(?<=[a-z])(?= [a-z])")
#: Vocabularies of this kind write every byte as one character: printable ones as
#: themselves, the others in order as the characters from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {byte: 0x100 + i for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
PART_CHARS = 1 << 20
REMEMBERED_PIECES = 300_000


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    ``config`` is the tokenizer's JSON text. A tokenizer that normalizes texts or
    cuts them otherwise has no shortcut, and all its texts are encoded.
    """

    def __init__(self, config: str):
        self.config, rules = config, json.loads(config)
        cutter = rules.get("pre_tokenizer") or {}
        self.has_shortcut = rules.get("normalizer") is None and cutter.get("type") == "ByteLevel" and (
            cutter.get("use_regex", True) and not cutter.get("add_prefix_space"))
        self.special = [token["content"] for token in rules.get("added_tokens", [])]
        self.single, self.tokenizer, self.known = frozenset(), None, None
        if self.has_shortcut:
            tokenizer = Tokenizer.from_str(config)
            texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
            whole = [t for t in texts if t and t not in self.special and PIECES.fullmatch(t)]
            self.single = frozenset(t for t, n in zip(whole, self._lengths(tokenizer, whole)) if n == 1)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tokenizer": None, "known": None}

    @staticmethod
    def _lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str | None) -> int:
        """The number of tokens of a whole text; 0 for null."""
        if not text:
            return 0
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.config)
        if not self.has_shortcut or UNUSUAL.search(text) or any(mark in text for mark in self.special):
            return self._lengths(self.tokenizer, [text])[0]
        total, start = 0, 0
        while start < len(text):
            gap = WORD_GAP.search(text, start + PART_CHARS) if len(text) > start + PART_CHARS else None
            end = gap.start() if gap else len(text)
            total += self._count_pieces(PIECES.findall(text, start, end))
            start = end
        return total

    def _count_pieces(self, pieces: list[str]) -> int:
        if self.known is None or len(self.known) > len(self.single) + REMEMBERED_PIECES:
            self.known = dict.fromkeys(self.single, 1)
        counts = np.fromiter(map(self.known.get, pieces, repeat(0)), np.int64, len(pieces))
        missing = [pieces[i] for i in np.flatnonzero(counts == 0).tolist()]
        if missing:
            new = list(dict.fromkeys(missing))
            merge = self.tokenizer.model.tokenize
            self.known.update(
                (piece, len(merge(piece.encode().decode("latin-1").translate(BYTE_CHARS)))) for piece in new)
        return int(counts.sum()) + sum(map(self.known.__getitem__, missing))


def with_token_counts(docs: DataFrame, config: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text as ``into``; a null text has none.

    Strings of special tokens inside a text count as the tokenizer takes them by
    default. A column of ``docs`` that is called ``into`` is replaced.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(config))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([counter.value.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn(into, count(text))


def run_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Size in bytes and tokens of every stored document, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of the tokenizer's file, by default the 50k
    byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        config = file.read()
    docs = with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"), config)
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                       "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
