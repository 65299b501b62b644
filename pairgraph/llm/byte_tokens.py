"""Byte-level BPE token ids of whole texts, cut into pieces of bounded length.

A text's ids end with ``END``.  They are stored as binary, four little-endian bytes for each id,
the usual form of token files.

Defined results: a null text counts as an empty one, which is ``END`` alone; the string of the
vocabulary's special token gives that token's id, as in the ``tokenizers`` library.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgraph.llm.columns import free_name

END = 0
#: How the vocabulary splits a text before it merges bytes.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = {"<|endoftext|>": 50256}
#: Longer white space is one word by itself; the splitting pattern can't go back over it.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


class Encoder:
    """Token ids from a rank file: a base64 token and its rank in every line."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=merges,
                                       special_tokens=SPECIAL)
        self.word = tiktoken.Encoding("word", pat_str=r"[\s\S]+", mergeable_ranks=merges,
                                      special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # The last character belongs to the word after it.
            end = space.end() - (space.end() < len(text))
            parts += [self.words.encode_to_numpy(text[at:space.start()], allowed_special="all"),
                      self.word.encode_to_numpy(text[space.start():end])]
            at = end
        parts += [self.words.encode_to_numpy(text[at:], allowed_special="all"), [END]]
        return np.concatenate(parts).astype("<u4")


def cut(ids: np.ndarray, most: int) -> list[bytes]:
    """The ids in pieces of ``most``; the first one may be shorter."""
    first = (len(ids) - 1) % most + 1
    return [ids[max(0, end - most):end].tobytes() for end in range(first, len(ids) + 1, most)]


def token_pieces(docs: DataFrame, ranks: bytes, most: int, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, a row for each piece: (piece, start, length, tokens) and the rest.

    ``piece`` counts from 0 and ``start`` is the number of the text's ids before it.  Columns of
    these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield pa.array([cut(encoder.encode(t.as_py() or ""), most) for t in batch],
                           pa.list_(pa.binary()))

    made = free_name(docs, "pieces")
    rest = [c for c in docs.columns if c.lower() not in (text.lower(), "piece", "start", "length", "tokens")]
    length = (F.octet_length("tokens") / 4).cast("long")
    first = (F.octet_length(F.col(made)[0]) / 4).cast("long")
    return (docs.withColumn(made, pieces.asNondeterministic()(F.col(text)))
            .select(*rest, first.alias(made), F.posexplode(made).alias("piece", "tokens"))
            .select(*rest, "piece",
                    F.when(F.col("piece") == 0, 0).otherwise(
                        F.col(made) + (F.col("piece") - 1) * F.lit(most)).cast("long").alias("start"),
                    length.alias("length"), "tokens"))
