"""Near-duplicate documents: an exact Jaccard join on word shingles with a token-group matrix.

Two documents link if their sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. *Equal sets* are one from the start, so exact copies never meet as pairs.
2. *Shared shingles.*  Each set deals out the three tenths of its shingles with the least hashes.  Two
   linked sets have a known number of these in common.  A set that shares fewer with all sets of
   about its size can't link to any and needs no comparison.
3. *Groups.*  The other sets are sorted so that similar ones are neighbours and cut into groups of
   bounded size.  Each group stores the union of its members' shingles, which bounds how much of a
   set any member can hold.  The members of each group are compared among themselves.
4. *Visits.*  Sets are then regrouped by the components found so far.  A set visits another group
   only if the group's first shingles hold as many of its own as any link needs, and only for members
   of other components.  The group is opened for it only if the union holds enough of its shingles.
   Here frequent shingles come last, so that a passage which many sets quote brings none of them
   together if they share nothing else.

Every stage works on blocks of bounded size, keeps all candidates and writes to shared storage.

Defined results: a document without words or text has no shingles and links with nothing; with
fewer than five words it is one shingle; rows that repeat an id are compared as any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgraph.llm import shingles
from pairgraph.llm.columns import free_name
from pairgraph.operators.components import components
from pairgraph.plans.common import write_table
from pairgraph.session import fresh_dir

SHINGLE_WORDS = 5
#: Sets link if 100 times the intersection is at least this many times the union.
PERCENT = 80
#: Sets in a group, and shingles at which a group is closed earlier.
GROUP_SETS = 1024
GROUP_SHINGLES = 1_000_000
#: Shingles that are counted together, about; a task's memory holds several copies of them.
PART_SHINGLES = 500_000
#: Groups that one task cuts; with many small tasks most groups would stay small.
GROUPS_PER_TASK = 4

#: Shingles that the most frequent ones are sought among, and how many of those are told to the tasks.
#: Both only change the work, never a link.
SAMPLED_SHINGLES = 50_000_000
FREQUENT_SHINGLES = 1_000_000
#: Bits of the map that sorts out most texts whose sets are not wanted.
MAP_BITS = 1 << 26

#: A set deals out its least tenth of shingles besides those that a linked set may lack.
SPARE = 10

DEALT = "part int, sets binary, classes binary, tokens binary"
DEALT_TYPE = pa.schema([("part", pa.int32()), ("sets", pa.binary()), ("classes", pa.binary()),
                        ("tokens", pa.binary())])
SHARING = "set long, known long, told long"
SET = "set long, size long, tokens binary"


def smallest_partner(size: Column) -> Column:
    """The least size of a set that links to one of ``size``."""
    return F.ceil(size * PERCENT / 100)


def least_common(size: Column) -> Column:
    """How many of its first shingles two sets have in common at least if the smaller has ``size``."""
    return F.greatest(F.floor(size / SPARE), F.lit(1))


def first_shingles(sizes: np.ndarray) -> np.ndarray:
    """How many shingles a set must deal out to find ``least_common`` of them in a linked set.

    All sets order their shingles by hash.  Of a set's shingles a linked one lacks a fifth at most,
    so the n-th that both hold is among the first n and a fifth of either.
    """
    return sizes - -(-PERCENT * sizes // 100) + np.maximum(sizes // SPARE, 1)


def size_classes(sizes: np.ndarray) -> np.ndarray:
    """Linked sets are in the same class or in neighbouring ones."""
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / PERCENT) + 1e-9).astype(np.uint8)


def pack(part: np.ndarray, sets: np.ndarray, classes: np.ndarray, tokens: np.ndarray) -> pa.Table:
    """One row for each part, with the set, its size class and the shingle of each entry."""
    order = np.lexsort((sets, part))
    part, columns = part[order], [sets[order], classes[order], tokens[order].astype(np.uint32)]
    at = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    cuts = list(zip(at, np.append(at[1:], len(part))))
    return pa.table([pa.array(part[at], pa.int32()),
                     *[pa.array([c[a:b].tobytes() for a, b in cuts], pa.binary())
                       for c in columns]], schema=DEALT_TYPE)


def runs(*columns: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def deal_shingles(parts: int):
    """Sends the first shingles of each set to the parts that look for other sets with them.

    A shingle that several sets of one chunk and size class hold is known to be shared: they only
    send how many such shingles they have, and a task sends one entry without a set in their place.
    A passage that very many documents quote is thus counted from few entries.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.uint64)
        for batch in batches:
            for n, text, tokens in shingles.chunks(batch.column(0), SHINGLE_WORDS):
                sets, sizes = shingles.set_hashes(n, text, tokens)
                first = np.zeros(n, bool)
                first[np.unique(sets, return_index=True)[1]] = True
                place = np.arange(len(text)) - np.searchsorted(text, text)
                dealt = first[text] & (place < first_shingles(sizes)[text])
                text, tokens, classes = text[dealt], tokens[dealt], size_classes(sizes)[text[dealt]]
                order = np.lexsort((classes, tokens))
                text, tokens, classes = text[order], tokens[order], classes[order]
                new = runs(tokens, classes)
                known = ~new | ~np.append(new[1:], True)[:len(new)]
                count = np.bincount(text[known], minlength=n)
                owner = np.flatnonzero(count)
                mark = tokens ^ shingles.mix(classes.astype(np.uint64) + np.uint64(1))
                blank = known & new & ~np.isin(mark, sent)
                sent = np.union1d(sent, mark[blank])
                alone = ~known | blank
                part = np.concatenate([tokens[alone] % np.uint64(parts),
                                       parts + sets[owner] % np.uint64(parts)])
                yield from pack(
                    part.astype(np.int32),
                    np.concatenate([np.where(blank, 0, sets[text])[alone].astype(np.uint64), sets[owner]]),
                    np.concatenate([classes[alone], np.zeros(len(owner), np.uint8)]),
                    np.concatenate([tokens[alone] >> np.uint64(16) & np.uint64(0xFFFFFFFF),
                                    count[owner].astype(np.uint64)])).to_batches()
    return deal


def find_shared(parts: int):
    """(set, known, told): how many shingles of a set others hold, by its own chunk or by this part."""
    def find(rows: pa.Table) -> pa.Table:
        sets, classes, tokens = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (
            ("sets", np.uint64), ("classes", np.uint8), ("tokens", np.uint32)))
        if rows["part"][0].as_py() >= parts:
            known, told = tokens.astype(np.int64), np.zeros(len(sets), np.int64)
        else:
            order = np.lexsort((sets, classes, tokens))
            sets, classes, tokens = sets[order], classes[order].astype(np.int64), tokens[order]
            at = np.flatnonzero(runs(tokens, classes))
            run = np.cumsum(runs(tokens, classes)) - 1
            # Sorted by set, a run with two sets differs at its ends.
            shared = sets[at] != sets[np.append(at[1:], len(sets)) - 1]
            near = (tokens[at][1:] == tokens[at][:-1]) & (np.diff(classes[at]) == 1)
            shared[1:] |= near
            shared[:-1] |= near
            kept = shared[run] & (sets != 0) & runs(tokens, classes, sets)
            sets, told = np.unique(sets[kept], return_counts=True)
            known = np.zeros(len(sets), np.int64)
        return pa.table({"set": sets.view(np.int64), "known": known, "told": told.astype(np.int64)})
    return find


def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set, size, tokens) of each text that has the set expected of it."""
    for batch in batches:
        wanted, at = batch.column(1).to_numpy().view(np.uint64), 0
        for n, text, tokens in shingles.chunks(batch.column(0), SHINGLE_WORDS):
            sets, sizes = shingles.set_hashes(n, text, tokens)
            ends = np.cumsum(sizes)
            own = np.flatnonzero(sets == wanted[at:at + n])
            at += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets[own].view(np.int64)), pa.array(sizes[own].astype(np.int64)),
                 pa.array([tokens[ends[i] - sizes[i]:ends[i]].tobytes() for i in own], pa.binary())],
                ["set", "size", "tokens"])


class Group:
    """Sets whose shingles are sorted together, each with the members that hold it."""

    def __init__(self, sets: np.ndarray, sizes: np.ndarray, tokens: list[np.ndarray]):
        self.sets, self.sizes = sets, sizes
        held = np.concatenate([*tokens, np.zeros(0, np.uint64)])
        order = np.argsort(held, kind="stable")
        self.tokens = held[order]
        self.member = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])[order]
        self.union = self.tokens[np.append(True, self.tokens[1:] != self.tokens[:-1])
                                 [:len(self.tokens)]]

    def linked(self, size: int, tokens: np.ndarray) -> np.ndarray:
        """The members that link to a set, by exact comparison if the union allows any."""
        at = np.searchsorted(self.union, tokens)
        held = self.union[np.minimum(at, len(self.union) - 1)] == tokens
        if 100 * held.sum() < PERCENT * size:
            return np.zeros(0, np.int64)
        tokens = tokens[held]
        first = np.searchsorted(self.tokens, tokens)
        found = np.searchsorted(self.tokens, tokens, side="right") - first
        ends = np.cumsum(found)
        at = np.arange(ends[-1]) + np.repeat(first - ends + found, found)
        both = np.bincount(self.member[at], minlength=len(self.sets))
        return np.flatnonzero(100 * both >= PERCENT * (self.sizes + size - both))


def spanning(links: list[tuple[int, np.ndarray]], n: int) -> list[tuple[int, int]]:
    """The fewest pairs that connect what ``links`` does, each to the least of its part."""
    part = list(range(n))

    def root(x: int) -> int:
        while part[x] != x:
            part[x] = part[part[x]]
            x = part[x]
        return x

    for a, others in links:
        a = root(a)
        for b in others.tolist():
            if (b := root(b)) != a:
                a, b = min(a, b), max(a, b)
                part[b] = a
    return [(x, root(x)) for x in range(n) if root(x) != x]


GROUP = ("group long, sets binary, sizes binary, ranks binary, counts binary, tokens binary, "
         "links array<struct<a: long, b: long>>")
GROUP_TYPE = pa.schema([("group", pa.int64()), *[(c, pa.binary()) for c in (
    "sets", "sizes", "ranks", "counts", "tokens")],
    ("links", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))])


def cut_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted sets (set, size, tokens, rank) into groups, with the links inside each.

    Rows that repeat a set count once.
    """
    def closed(some: list[tuple]) -> pa.RecordBatch:
        sets, sizes, tokens, ranks = zip(*some)
        tokens = [np.frombuffer(t, np.uint64) for t in tokens]
        group = Group(np.array(sets, np.int64), np.array(sizes, np.int64), tokens)
        links = spanning([(n, group.linked(sizes[n], t)) for n, t in enumerate(tokens)], len(sets))
        row = {"group": sets[0], "sets": group.sets.tobytes(), "sizes": group.sizes.tobytes(),
               "ranks": np.array(ranks, np.int64).tobytes(),
               "counts": np.array([len(t) for t in tokens], np.int64).tobytes(),
               "tokens": b"".join(t.tobytes() for t in tokens),
               "links": [{"a": sets[a], "b": sets[b]} for a, b in links]}
        return pa.RecordBatch.from_pylist([row], GROUP_TYPE)

    some, size, last = [], 0, None
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if row[0] == last:
                continue
            last = row[0]
            some.append(row)
            size += len(row[2]) // 8
            if len(some) == GROUP_SETS or size >= GROUP_SHINGLES:
                yield closed(some)
                some, size = [], 0
    if some:
        yield closed(some)


def read_group(row: dict) -> tuple[Group, np.ndarray, list[np.ndarray]]:
    sets, sizes, ranks, counts = (np.frombuffer(row[c], np.int64) for c in
                                  ("sets", "sizes", "ranks", "counts"))
    tokens = np.split(np.frombuffer(row["tokens"], np.uint64), np.cumsum(counts)[:-1])
    return Group(sets, sizes, tokens), ranks, tokens


def frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the sets, sorted, and how often each occurs, as a power of two."""
    @F.arrow_udf("array<long>")
    def numbers(tokens: pa.Array) -> pa.Array:
        values = [np.frombuffer(t, np.int64) for t in tokens.to_pylist()]
        ends = np.cumsum([0] + [len(v) for v in values])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))

    total = sets.agg(F.sum("size")).first()[0] or 0
    part = max(1, total // SAMPLED_SHINGLES)
    sampled = sets.where(F.pmod(F.xxhash64("set"), F.lit(part)) == 0)
    found = (sampled.select(F.explode(numbers("tokens")).alias("token")).groupBy("token").count()
             .where("count > 2").orderBy(F.desc("count"), "token").limit(FREQUENT_SHINGLES).toArrow())
    tokens = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(found["count"].to_numpy()[order]).astype(np.uint8)


def rare_first(sizes: np.ndarray, tokens: list[np.ndarray], frequent: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of all sets, and how many each has; frequent shingles come last."""
    held = np.concatenate([*tokens, np.zeros(0, np.uint64)])
    lengths = np.array([len(t) for t in tokens], np.int64)
    member = np.repeat(np.arange(len(tokens)), lengths)
    often = np.zeros(len(held), np.uint8)
    if len(frequent[0]):
        at = np.minimum(np.searchsorted(frequent[0], held), len(frequent[0]) - 1)
        often = np.where(frequent[0][at] == held, frequent[1][at], 0)
    held = held[np.lexsort((held, often, member))]
    place = np.arange(len(held)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    told = np.minimum(first_shingles(sizes), lengths)
    return held[place < told[member]].view(np.int64), told


def matrix_rows(frequent):
    """(token, group, low, least, most) of the members that have a shingle among their first.

    ``low`` is their least rank, ``least`` and ``most`` bound their sizes.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                group, ranks, tokens = read_group(row)
                token, n = rare_first(group.sizes, tokens, frequent.value)
                rank, size = np.repeat(ranks, n), np.repeat(group.sizes, n)
                order = np.argsort(token, kind="stable")
                token, rank, size = token[order], rank[order], size[order]
                at = np.flatnonzero(np.append(True, token[1:] != token[:-1])[:len(token)])
                bounds = [f.reduceat(x, at) if len(at) else x for f, x in
                          ((np.minimum, rank), (np.minimum, size), (np.maximum, size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (token[at], np.full(len(at), row["group"]), *bounds)],
                    ["token", "group", "low", "least", "most"])
    return rows


def query_rows(frequent):
    """(token, set, home, rank, size) for each set and each of its first shingles."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                group, ranks, tokens = read_group(row)
                token, n = rare_first(group.sizes, tokens, frequent.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token), pa.array(np.repeat(group.sets, n)),
                     pa.array(np.full(len(token), row["group"])), pa.array(np.repeat(ranks, n)),
                     pa.array(np.repeat(group.sizes, n))], ["token", "set", "home", "rank", "size"])
    return rows


def open_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of visiting sets to members; each group comes first and its visitors after it.

    Members that the group's own links connect get one link from a visitor.
    """
    group, part = None, np.zeros(0, np.int64)
    for batch in batches:
        links = []
        for row in batch.to_pylist():
            if row["visitor"] is None:
                group = read_group(row)[0]
                joined = {x["a"]: x["b"] for x in row["links"]}
                part = np.array([joined.get(m, m) for m in group.sets.tolist()])
            else:
                found = group.linked(row["size"], np.frombuffer(row["tokens"], np.uint64))
                links += [(row["visitor"], m) for m in np.unique(part[found]).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64())
                                          for i in (0, 1)], ["a", "b"])


def perhaps_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is none of ``keys``.

    The keys are marked in a map of ``MAP_BITS`` bits, whatever their number, which every task gets.
    """
    def place(c: str) -> Column:
        # The bitmap functions count from 1.
        return F.pmod(F.xxhash64(c), F.lit(MAP_BITS)) + 1

    bits = keys.groupBy(F.bitmap_bucket_number(place(keys.columns[0])).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(keys.columns[0]))).alias("_bits"))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(place(key)) == F.col("_bucket")).where(marked).select(
        *rows.columns)


def linkable_sets(docs: DataFrame, key: str, text: str, leaders: DataFrame) -> DataFrame:
    """(set, size, tokens) of the distinct sets that may link to another one.

    ``leaders`` names one document (least) for each set and its n_shingles.  Their total sets the
    number of parts, so that no part outgrows a task.  Rows that repeat key and text repeat the set.
    """
    total = leaders.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-total // PART_SHINGLES))
    dealt = docs.select(text).mapInArrow(deal_shingles(parts), DEALT)
    shared = (dealt.groupBy("part").applyInArrow(find_shared(parts), SHARING)
              .groupBy("set").agg((F.max("known") + F.sum("told")).alias("shared")))
    enough = F.col("shared") >= least_common(smallest_partner(F.col("n_shingles")))
    wanted = write_table(leaders.join(shared, "set").where(enough).select("least", "set"),
                         fresh_dir(docs.sparkSession, "wanted"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    texts = perhaps_in(texts, wanted.select("least"), "key")
    return (texts.join(wanted, texts["key"].eqNullSafe(wanted["least"])).select("text", "set")
            .mapInArrow(read_sets, SET))


def links_between(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets which links of similarity 0.8 or more connect."""
    spark = sets.sparkSession
    start = F.substring("tokens", 1, 8)
    tasks = -(-sets.count() // (GROUPS_PER_TASK * GROUP_SETS)) or 1
    near = (sets.select("*", F.lit(0).cast("long").alias("rank"))
            .repartitionByRange(tasks, start, "set").coalesce(tasks)
            .sortWithinPartitions(start, "set"))
    groups = near.mapInArrow(cut_groups, GROUP).select(F.inline("links"))
    first = write_table(groups, fresh_dir(spark, "links"))

    # Large components get low ranks: their members are visited and do not visit.
    found = components(first)
    counted = found.groupBy("component").agg(F.count("*").alias("n"))
    ranked = (sets.select("set", start.alias("start")).distinct()
              .join(found.join(counted, "component"), F.col("set") == F.col("id"), "left")
              .select("set", "start", F.coalesce("component", "set").alias("part"),
                      F.coalesce("n", F.lit(1)).alias("n")))
    # Among equally large ones, those that share their least shingle are neighbours.
    places = ranked.groupBy("part").agg(F.min("start").alias("start"))
    rank = (F.shiftleft(-F.least(F.floor(F.log2("n")), F.lit(31)).cast("long"), 58)
            + F.shiftleft(F.pmod(F.xxhash64("start"), F.lit(1 << 26)), 32)
            + F.pmod(F.xxhash64("part"), F.lit(1 << 32)))
    ranks = ranked.drop("start").join(places, "part").select("set", rank.alias("rank"))
    near = (sets.join(ranks, "set").select("set", "size", "tokens", "rank")
            .repartitionByRange(tasks, "rank", "set").coalesce(tasks)
            .sortWithinPartitions("rank", "set"))
    groups = write_table(near.mapInArrow(cut_groups, GROUP), fresh_dir(spark, "groups"))

    frequent = spark.sparkContext.broadcast(frequent_shingles(sets))
    matrix = groups.mapInArrow(matrix_rows(frequent), "token long, group long, low long, least long, most long")
    queries = groups.mapInArrow(query_rows(frequent), "token long, set long, home long, rank long, size long")
    fits = (100 * F.col("most") >= PERCENT * F.col("size")) & (
        PERCENT * F.col("least") <= 100 * F.col("size"))
    visits = (queries.join(matrix, "token").where("group <> home AND low < rank").where(fits)
              .groupBy("set", "group", "size").count()
              .where(F.col("count") >= least_common(smallest_partner(F.col("size")))).select("set", "group"))
    visitors = visits.join(sets, "set").select(
        "group", F.col("set").alias("visitor"), "size", "tokens")
    blank = [F.lit(None).cast(groups.schema[c].dataType).alias(c)
             for c in ("sets", "sizes", "ranks", "counts", "links")]
    meeting = groups.join(visits.select("group").distinct(), "group", "left_semi").select(
        "group", F.lit(None).cast("long").alias("visitor"), F.lit(None).cast("long").alias("size"),
        "tokens", "sets", "sizes", "ranks", "counts", "links").union(visitors.select("*", *blank))
    second = (meeting.repartition("group").sortWithinPartitions("group", F.col("visitor").asc_nulls_first())
              .mapInArrow(open_groups, "a long, b long"))
    return first.union(groups.select(F.inline("links"))).union(second)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for each row; components are named by their least key."""
    spark = docs.sparkSession

    @F.arrow_udf("set long, n_shingles long")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shingles.set_hashes(*c) for c in shingles.chunks(texts, SHINGLE_WORDS)]
            columns = [np.concatenate([np.zeros(0, kind), *[f[i] for f in found]]).astype(kind)
                       for i, kind in ((0, np.uint64), (1, np.int64))]
            yield pa.StructArray.from_arrays([pa.array(c.view(np.int64)) for c in columns],
                                             ["set", "n_shingles"])

    rows = write_table(docs.select(F.col(key).alias("key"), measured(F.col(text)).alias("m"))
                       .select("key", "m.*"), fresh_dir(spark, "sets"))
    leaders = rows.where("n_shingles > 0").groupBy("set").agg(
        F.min("key").alias("least"), F.first("n_shingles").alias("n_shingles"))
    sets = write_table(linkable_sets(docs, key, text, leaders), fresh_dir(spark, "linkable"))
    found = components(links_between(sets))
    named = leaders.join(found, leaders["set"] == found["id"], "left").select(
        "set", "least", F.coalesce("component", "set").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("set", "component_id")
    return rows.where("n_shingles > 0").join(named, "set").select(
        F.col("key").alias(key), "n_shingles", "component_id").union(
        rows.where("n_shingles = 0").select("key", "n_shingles", "key"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component, the one with the least key, and all columns.

    Documents without words stay.  Rows that repeat both key and text are one document.
    """
    row = free_name(docs, "row")
    marked = docs.withColumn(row, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    found = near_duplicates(marked.select(row, F.col(text).alias("text")), row)
    kept = found.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return marked.join(kept, row, "left_semi").dropDuplicates([row]).select(docs.columns)
