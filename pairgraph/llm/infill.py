"""Fill-in-the-middle transformation: a text's middle moves behind its suffix.

A text is a row of units, each a run of letters A-Z or any other single character.  Two places
between units, drawn from the digest of the row's key, cut it into prefix, middle and suffix.  The
parts are written in one of two orders, each behind its marker; the rest of the texts stay plain.

Texts travel as pieces of ``PIECE_UNITS`` units.  A secondary sort (partition by row, sort by row and
place) brings the pieces of each output together in order, and they are streamed into digests or
texts.  Sorting the same partitions by the place in the original restores and checks the texts.

Defined results: a null text counts as an empty one; texts that are empty or hold a marker stay
plain; a null key is drawn for like an empty one; repeated rows give a result each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
#: The parts of each form in the order in which they are written.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: The parts in the order of the original text.
ORIGINAL = (PREFIX, MIDDLE, SUFFIX)
#: Percentages of the texts that stay plain, and of the others that are written suffix first.
PLAIN_SHARE = 10
SPM_SHARE = 20
SEED = 1
PIECE_UNITS = 4096

ROW = "spread long, number long"
FACTS = "n long, form string, prefix_chars long, middle_chars long"


def unit_ends(text: str) -> np.ndarray:
    """The place before the first unit, 0, and the end of every unit, in characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = (codes | 32) - 97 < 26
    inside = letter[1:] & letter[:-1]
    return np.concatenate([[0], np.flatnonzero(~inside) + 1, [len(text)]]) if text else np.zeros(1, int)


def pieces_of(key: str | None, text: str) -> Iterator[tuple]:
    """(n, form, prefix_chars, middle_chars, place, piece) of each piece of the output, in order."""
    ends = unit_ends(text)
    n = len(ends) - 1
    digest = hashlib.sha256(f"{SEED}:{key or ''}".encode()).digest()
    draws = np.frombuffer(digest, ">u4").tolist()
    start, end = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    if not text or any(m in text for m in MARKERS) or draws[2] % 100 >= 100 - PLAIN_SHARE:
        facts, parts = (n, "plain", None, None), [("", 0, n)]
    else:
        form = "spm" if draws[3] % 100 < SPM_SHARE else "psm"
        units = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, n)}
        facts = (n, form, int(ends[start]), int(ends[end] - ends[start]))
        parts = [(marker, *units[marker]) for marker in ORDERS[form]]
    place = 0
    for marker, first, last in parts:
        for at in range(first, max(last, first + 1), PIECE_UNITS):
            piece = text[ends[at]:ends[min(at + PIECE_UNITS, last)]]
            yield *facts, place, marker + piece if at == first else piece
            place += 1


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def arrow(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def batches_of(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows in record batches, made as the rows come."""
    while some := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)],
                                         schema=schema)


def output_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all outputs, those of a row in one partition and sorted by their place.

    ``spread`` and ``number`` tell the rows of ``docs`` apart and ``key`` is carried along.
    """
    columns = f"{ROW}, {FACTS}, place long, piece string, key string"
    schema = arrow(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ((spread, number, *piece, k) for spread, number, k, t in rows_of(batches)
                for piece in pieces_of(k, t or ""))
        return batches_of(made, schema)

    rows = docs.select(F.xxhash64(key, text).alias("spread"),
                       F.monotonically_increasing_id().alias("number"),
                       F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    pieces = rows.mapInArrow(cut, columns)
    return pieces.repartition("spread").sortWithinPartitions("spread", "number", "place")


def transform(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) of every row."""
    columns = f"key string, {FACTS}, output string"
    schema = arrow(columns)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def outputs() -> Iterator[tuple]:
            for _, pieces in groupby(rows_of(batches), key=lambda r: r[:2]):
                first = next(pieces)
                yield first[8], *first[2:6], first[7] + "".join(p[7] for p in pieces)
        return batches_of(outputs(), schema, 100)

    done = output_pieces(docs, key, text).mapInArrow(join, columns)
    return done.select(F.col("key").cast(docs.schema[key].dataType).alias(key), *done.columns[1:])


def restore(output: Column, form: Column) -> Column:
    """The original text, from an output and its form."""
    parts = F.split(output, "<[PSM]>")
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) of every row.

    No output is held as a whole.  The restored text is put together from the pieces of the
    output alone, whose markers say which part they begin.
    """
    parts = f"{ROW}, {FACTS}, part long, place long, piece string, key string"
    results = f"key string, {FACTS}, output_sha256 string, restored_sha256 string"
    parts_schema, results_schema = arrow(parts), arrow(results)

    def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send the pieces on without markers, and the digest of each output behind them."""
        def sent() -> Iterator[tuple]:
            for _, pieces in groupby(rows_of(batches), key=lambda r: r[:2]):
                digest, part = hashlib.sha256(), 0
                for *facts, place, piece, k in pieces:
                    digest.update(piece.encode())
                    if facts[3] != "plain" and piece[:3] in MARKERS:
                        part, piece = ORIGINAL.index(piece[:3]), piece[3:]
                    yield *facts, part, place, piece, None
                yield *facts, len(ORIGINAL), 0, digest.hexdigest(), k
        return batches_of(sent(), parts_schema)

    def digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def restored() -> Iterator[tuple]:
            digest = hashlib.sha256()
            for _, _, *facts, part, _, piece, k in rows_of(batches):
                if part < len(ORIGINAL):
                    digest.update(piece.encode())
                else:
                    yield k, *facts, piece, digest.hexdigest()
                    digest = hashlib.sha256()
        return batches_of(restored(), results_schema)

    sent = output_pieces(docs, key, text).mapInArrow(digest_output, parts)
    done = sent.sortWithinPartitions("spread", "number", "part", "place").mapInArrow(
        digest_restored, results)
    return done.select(F.col("key").cast(docs.schema[key].dataType).alias(key), *done.columns[1:])
