"""Packing of token pieces into as few training sequences of fixed capacity as possible.

Pieces longer than a third of the capacity go at most two into a sequence.  They are matched
greedily: the longest with the longest partner that fits beside it.  Shorter pieces, from long to
short, then go where the least room is left that holds them (best fit).

Pieces of equal length are alike, so only their number matters.  The decisions are made on the
number of pieces of each length, a table no longer than the capacity, and give a short list of
placements: "the next 5,000 pieces of 700 tokens go two each into sequences 100 to 2,599".  Every
piece then finds its place by its rank among those of its length.  Ranks come from counts of
hashed parts, so that no task holds all pieces of one length.

Defined results: pieces whose length is null or not between 1 and the capacity get null places;
repeated rows are packed each for itself; an empty table stays empty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairgraph.llm.columns import free_name

#: Pieces in one hashed part, on average.
PART_ROWS = 50_000


class Placement(NamedTuple):
    """Pieces of one length, by rank, and the like-filled sequences that take ``each`` of them."""

    length: int
    first: int
    number: int
    sequence: int
    each: int
    offset: int


class Sequences:
    """Runs of like-filled sequences, by the room that is left in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.made = 0
        self.by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def start(self, number: int) -> int:
        """Number new sequences and return the first of them."""
        self.made += number
        return self.made - number

    def keep(self, room: int, first: int, number: int) -> None:
        if room and number:
            self.by_room[room].append((first, number))

    def fill(self, length: int, rank: int, number: int, room: int, first: int, count: int
             ) -> Iterator[Placement]:
        """Fill ``count`` sequences that have this ``room`` with up to ``number`` pieces."""
        each, offset = room // length, self.capacity - room
        full = min(count, number // each)
        if full:
            yield Placement(length, rank, full * each, first, each, offset)
        self.keep(room - each * length, first, full)
        rest = number - full * each
        if full < count and rest:
            yield Placement(length, rank + full * each, rest, first + full, each, offset)
            self.keep(room - rest * length, first + full, 1)
            full += 1
        self.keep(room, first + full, count - full)


def matched(left: dict[int, int], sequences: Sequences) -> Iterator[Placement]:
    """Place the pieces above a third of the capacity, one or two in a sequence."""
    capacity = sequences.capacity
    shortest = capacity // 3 + 1
    used: dict[int, int] = defaultdict(int)
    for long in range(capacity, shortest - 1, -1):
        while left[long]:
            partner = next((other for other in range(min(long, capacity - long), shortest - 1, -1)
                            if left[other] > (other == long)), 0)
            if partner == long:
                number = left[long] // 2
                pieces = [(long, 2 * number, 2, 0)]
            else:
                number = min(left[long], left[partner]) if partner else left[long]
                pieces = [(long, number, 1, 0), (partner, number, 1, long)][:2 if partner else 1]
            first = sequences.start(number)
            for length, taken, each, offset in pieces:
                yield Placement(length, used[length], taken, first, each, offset)
                left[length] -= taken
                used[length] += taken
            sequences.keep(capacity - long - partner, first, number)


def placements(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where the pieces go, given how many there are of each length.

    The list depends on how many lengths there are, not on how many pieces: each length splits
    at most two runs of sequences, and each piece put into a run at least halves its room.
    """
    left = defaultdict(int, counts)
    sequences = Sequences(capacity)
    placed = list(matched(left, sequences))
    for length in range(capacity // 3, 0, -1):
        rank, room = 0, length
        while rank < left[length]:
            while room < capacity and not sequences.by_room[room]:
                room += 1
            if sequences.by_room[room]:
                first, count = sequences.by_room[room].pop()
            else:
                count = -(-(left[length] - rank) // (capacity // length))
                first = sequences.start(count)
            new = list(sequences.fill(length, rank, left[length] - rank, room, first, count))
            placed += new
            rank += sum(p.number for p in new)
    return placed


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in the packed sequences.

    Columns of those names are replaced.  The table is read twice, so store it first if it is
    costly to make.  Its columns together tell rows apart and spread them over the tasks.
    """
    pieces = pieces.drop("sequence_id", "offset")
    part, rank, size = (free_name(pieces, n) for n in ("part", "rank", "size"))
    parts = pieces.count() // PART_ROWS + 1
    valid = F.col(length).between(1, capacity)
    spread = pieces.withColumns({part: F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)),
                                 size: F.when(valid, F.col(length)).cast("long")})
    counts = spread.where(valid).groupBy(size, part).agg(F.count("*").alias("n"))
    totals = {r[0]: r[1] for r in counts.groupBy(size).agg(F.sum("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        placements(totals, capacity),
        "length long, first long, number long, sequence long, each long, offset long")
    before = F.sum("n").over(Window.partitionBy(size).orderBy(part)) - F.col("n")
    ranges = counts.withColumn("before", before).alias("c")
    # The placements that concern each part, with the ranks that its first piece has there.
    plan = ranges.join(plan.alias("p"), (F.col(f"c.{size}") == F.col("p.length"))
                       & F.expr("p.first < c.before + c.n and c.before < p.first + p.number"))
    plan = plan.select(size, part, F.struct((F.col("before") - F.col("first")).alias("ahead"),
                                            "number", "sequence", "each", "offset").alias("place"))
    ranked = spread.withColumn(rank, F.row_number().over(
        Window.partitionBy(size, part).orderBy(*[c for c in pieces.columns])) - 1)
    at = F.col(rank) + F.col("place.ahead")
    turn = at % F.col("place.each")
    placed = ranked.join(plan, [size, part], "left").where(
        F.col("place").isNull() | ((at >= 0) & (at < F.col("place.number"))))
    return placed.select(
        *pieces.columns,
        (F.col("place.sequence") + ((at - turn) / F.col("place.each")).cast("long")).alias("sequence_id"),
        (F.col("place.offset") + turn * F.col(size)).alias("offset"))


def sequences(packed: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(sequence_id, tokens, starts): each training sequence and where its pieces start."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.col(tokens).alias("tokens"))))
    joined = F.aggregate("parts", F.lit(b""), lambda made, p: F.concat(made, p["tokens"]))
    return (packed.where("sequence_id is not null").groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", joined.alias("tokens"), F.col("parts.offset").alias("starts")))
