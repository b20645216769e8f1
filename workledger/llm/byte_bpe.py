"""Encode texts with the ranks of a byte-level BPE vocabulary, and decode them again.

A text is first cut into pieces by a pattern, then the bytes of each piece are
merged into tokens. Long texts are cut into overlapping chunks, which tasks
split into pieces in parallel. A chunk may begin inside a piece, but soon a piece
starts at the same place in both chunks that share an overlap. From there on both
agree, since the pattern only looks ahead: the chunks are stitched at that place,
and what lies between two stitches is encoded on its own. Decoding joins the bytes
of the tokens.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from workledger.llm.storage import read_table, stored

#: The pieces into which the vocabulary's tokenizer cuts a text.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 10
#: As many characters before the end of a chunk, its cut can show in the pieces.
CUT_REACH = 4


class ByteCoder:
    """Encodes and decodes with ``ranks``, the number of each token by its bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def from_file(cls, path: str) -> ByteCoder:
        """A vocabulary of lines with a token in base64, a blank and its rank."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def encode(self, text: str | None) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text or ""), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def piece_starts(chunk: str, chunk_chars: int, overlap: int) -> tuple[list[int], list[int]]:
    """Where pieces start in the first ``overlap`` characters of a chunk, and in those after ``chunk_chars``.

    The latter count from there, stand clear of the chunk's end and follow no white space, so that a
    text cut there has the same pieces.
    """
    starts = [piece.start() for piece in regex.finditer(PIECES, chunk)]
    last = len(chunk) - CUT_REACH
    return ([s for s in starts if s < overlap],
            [s - chunk_chars for s in starts if chunk_chars <= s <= last and not chunk[s - 1].isspace()])


def _encoder(coder):
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [coder.value.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    # Else Spark would encode anew for every column that is made of the tokens.
    return encode.asNondeterministic()


def with_token_ids(docs: DataFrame, coder: ByteCoder, text: str = "text", into: str = "token_ids",
                   chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with the tokens of each whole text as the array ``into``; a null text has none.

    Strings of special tokens are ordinary text. Texts of more than ``chunk_chars``
    characters are encoded in chunks. One without a common start of pieces in some
    overlap, such as a single endless word, is encoded at once. A column of
    ``docs`` that is called ``into`` is replaced.
    """
    encode = _encoder(docs.sparkSession.sparkContext.broadcast(coder))
    columns = [c for c in docs.columns if c != into]
    is_long = F.coalesce(F.char_length(text), F.lit(0)) > chunk_chars
    short = docs.where(~is_long).select(*columns, encode(F.col(text)).alias(into))
    long = stored(docs.where(is_long).select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "long-texts")

    cores = F.regexp_extract_all(F.col("doc")[text], F.lit(f"(?s).{{1,{chunk_chars}}}"), 0)
    chunks = long.select("row", cores.alias("cores")).select("row", F.posexplode(F.transform("cores", lambda core, i: F.concat(
        core, F.coalesce(F.substring(F.get("cores", i + 1), 1, overlap), F.lit(""))))).alias("part", "chunk")).repartition("row", "part")

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def starts(texts: pa.Array) -> pa.Array:
        found = [piece_starts(chunk.as_py(), chunk_chars, overlap) for chunk in texts]
        return pa.StructArray.from_arrays([pa.array(side, pa.list_(pa.int32())) for side in (
            [head for head, _ in found], [tail for _, tail in found])], ["head", "tail"])

    in_order = Window.partitionBy("row").orderBy("part")
    common = F.array_min(F.array_intersect("starts.head", F.lag("starts.tail").over(in_order)))
    stitches = stored(chunks.select("row", "part", starts("chunk").alias("starts")).select(
        "row", "part", F.when(F.col("part") == 0, 0).otherwise(common).alias("first")).select(
        "*", (F.lead("first").over(in_order) + chunk_chars).alias("end")), "stitches")
    unstitched = stitches.where("first is null").select("row").distinct().withColumn("at_once", F.lit(True))
    spans = chunks.join(stitches, ["row", "part"]).select("row", "part", encode(F.substring(
        F.col("chunk"), F.col("first") + 1, F.coalesce("end", F.char_length("chunk")) - F.col("first"))).alias("ids"))
    joined = spans.groupBy("row").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda span: span["ids"])).alias("ids"))
    at_once = encode(F.when(F.col("at_once"), F.col("doc")[text]))
    return short.unionByName(long.join(joined, "row").join(unstitched, "row", "left").select(
        "doc", "ids", "at_once", at_once.alias("whole")).select(
        *[F.col("doc")[c].alias(c) for c in columns], F.when(F.col("at_once"), F.col("whole")).otherwise(F.col("ids")).alias(into)))


def with_decoded(docs: DataFrame, coder: ByteCoder, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the tokens ``ids`` stand for as ``into``; null without tokens to decode."""
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(row.values.to_numpy()) if row.is_valid else None for row in lists], pa.binary())

    return docs.withColumn(into, decode(ids))


@F.arrow_udf(BinaryType())
def packed_ids(lists: pa.Array) -> pa.Array:
    """Each array of tokens as little-endian unsigned 32-bit integers in a row."""
    return pa.array([row.values.to_numpy().astype("<u4").tobytes() if row.is_valid else None for row in lists], pa.binary())


def run_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every stored document and decode it again: the number of tokens, and digests of them and of the decoded bytes.

    ``ranks`` is the path of the vocabulary, by default the 50k byte-level one in the
    folder that TOKENIZER_DIR names.
    """
    coder = ByteCoder.from_file(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = with_token_ids(read_table(spark, folder, "documents").select("doc_id", "text"), coder)
    return with_decoded(encoded.drop("text"), coder).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(packed_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
