"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch of texts are written one after the other and their suffixes sorted.  A binary
search for every piece of the vocabulary gives the range of suffixes that start with it, and so
every place where it occurs.  Those matches are the edges from one position to a later one.
Relaxing them joins neighbouring symbols by the best-scored edge that spans both, until none is
left, which gives the segmentation of a byte-pair model.

Defined results: a null text has null ids, an empty one has none; characters outside the
vocabulary are written as their UTF-8 bytes; decoding returns the text, with U+2581 as a space,
because the model writes spaces so.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A word with the spaces before it; no piece reaches over the end of one.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters of texts that are encoded at a time (one text may be longer).
CHUNK_CHARS = 1_500_000
#: Words whose pieces are remembered before the memory of them starts afresh.
KNOWN_WORDS = 200_000
#: Longer words are joined one by one instead of all words at once.
LONG_WORD = 48


class Pieces:
    """The vocabulary of a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        sp = spm.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        special = {i for i in ids if sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)}
        self.bytes_at = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        plain = sorted((sp.id_to_piece(i), i) for i in ids if i not in special)
        self.text = np.array([p for p, _ in plain])
        self.ids = np.array([i for _, i in plain], np.int32)
        self.longest = max(len(p) for p, _ in plain)
        # Rank 0 is the best score; equal scores share a rank.
        scores = np.array([sp.get_score(i) for _, i in plain])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.output = [b"" if i in special else sp.id_to_piece(i).replace(SPACE, " ").encode()
                       for i in ids]
        for value, i in self.bytes_at.items():
            self.output[i] = bytes([value])

    def edges(self, text: str) -> np.ndarray:
        """For each position and length, the number of the piece that is there, or -1.

        ``text`` is the words with a line break after each; no piece holds one.
        """
        codes = np.frombuffer((text + "\n" * self.longest).encode("utf-32-le"), np.uint32)
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.longest)[:len(text)]
        suffixes = np.ascontiguousarray(windows).view(f"U{self.longest}").ravel()
        order = np.argsort(suffixes)
        ordered = suffixes[order]
        first = np.searchsorted(ordered, self.text)
        after = np.searchsorted(ordered, np.char.add(self.text, "\U0010ffff"))
        found = after - first
        ends = np.cumsum(found)
        at = order[np.arange(ends[-1]) + np.repeat(first - ends + found, found)]
        piece = np.repeat(np.arange(len(self.text)), found)
        table = np.full((len(text), self.longest + 1), -1, np.int32)
        table[at, np.char.str_len(self.text)[piece]] = piece
        return table


def join_words(edges: np.ndarray, rank: np.ndarray, start: np.ndarray, size: np.ndarray) -> list:
    """Symbol starts of many words: each round joins the best pair of every word, leftmost first."""
    longest = edges.shape[1] - 1
    word = np.repeat(np.arange(len(start)), size)
    left = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + start[word]
    done = []
    never = np.iinfo(np.int64).max
    ends = start + size
    while len(left):
        following = np.append(left[1:], 0)
        same = np.append(word[1:] == word[:-1], False)
        after = np.append(np.where(same[1:], following[1:], ends[word[1:]]), 0)
        length = np.where(same, after - left, 0)
        piece = np.where(same & (length <= longest), edges[left, np.minimum(length, longest)], -1)
        key = np.where(piece >= 0, rank[piece].astype(np.int64) << 32 | np.arange(len(left)), never)
        firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(key, firsts)
        open_words = best != never
        spans = np.diff(np.append(firsts, len(left)))
        open_symbols = np.repeat(open_words, spans)
        done.append((word[~open_symbols], left[~open_symbols]))
        gone = (best[open_words] & 0xFFFFFFFF) + 1
        open_symbols[gone] = False
        word, left = word[open_symbols], left[open_symbols]
    return done


def join_long(edges: np.ndarray, rank: np.ndarray, start: int, size: int) -> np.ndarray:
    """Symbol starts of one long word, with the pairs in a heap."""
    longest = edges.shape[1] - 1
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap: list[tuple[int, int, int]] = []

    def add(a: int) -> None:
        if a >= 0 and after[a] < size and (end := after[after[a]]) - a <= longest:
            if (piece := edges[start + a, end - a]) >= 0:
                heapq.heappush(heap, (int(rank[piece]), a, end))

    for a in range(size):
        add(a)
    alive = [True] * size
    while heap:
        _, a, end = heapq.heappop(heap)
        if not alive[a] or after[a] >= size or not alive[after[a]] or after[after[a]] != end:
            continue
        alive[after[a]] = False
        after[a] = end
        if end < size:
            before[end] = a
        add(a)
        add(before[a])
    return start + np.flatnonzero(alive)


def encode_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words, one after the other, and how many each word has."""
    text = "".join(w.replace("\n", "\0") + "\n" for w in words)
    edges = pieces.edges(text)
    size = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(size + 1) - size - 1
    short = np.flatnonzero(size <= LONG_WORD)
    parts = [left for _, left in join_words(edges, pieces.rank, start[short], size[short])]
    parts += [join_long(edges, pieces.rank, int(start[w]), int(size[w]))
              for w in np.flatnonzero(size > LONG_WORD)]
    left = np.sort(np.concatenate(parts))
    word = np.searchsorted(start, left, side="right") - 1
    end = np.minimum(np.append(left[1:], len(text)), (start + size)[word])
    piece = edges[left, end - left]
    ids = np.where(piece >= 0, pieces.ids[piece], -1)
    outside = np.flatnonzero(ids < 0)
    if len(outside):
        counts = np.ones(len(ids), np.int64)
        spelled = []
        for n in outside:
            w = word[n]
            letter = words[w][left[n] - start[w]]
            spelled.append([pieces.bytes_at.get(b, pieces.unknown)
                            for b in letter.encode("utf-8", "replace")])
            counts[n] = len(spelled[-1])
        at = np.cumsum(counts) - counts
        ids, word = np.repeat(ids, counts), np.repeat(word, counts)
        for n, some in zip(outside, spelled):
            ids[at[n]:at[n] + len(some)] = some
    return ids.astype(np.int32), np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes texts; words that they share are matched once."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        #: Numbers the words in the order in which they are first seen.
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.int32)
        self.size = np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        if words:
            ids, size = encode_words(words, self.pieces)
            self.ids = np.concatenate([self.ids, ids])
            self.size = np.concatenate([self.size, size])

    def chunk(self, texts: list[str | None]) -> pa.Array:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        known, before = self.known, len(self.known)
        numbers: list[int] = []
        words = np.zeros(len(texts) + 1, np.int64)
        for n, text in enumerate(texts):
            if text:
                numbers += map(known.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE)))
            words[n + 1] = len(numbers)
        self.learn(list(known)[before:])
        word = np.array(numbers, np.int64)
        size = self.size[word]
        ends = np.append(0, np.cumsum(size))
        start = np.cumsum(self.size) - self.size
        at = np.arange(ends[-1]) + np.repeat(start[word] - ends[:-1], size)
        offsets = pa.array(ends[words].astype(np.int32),
                           mask=np.array([*(t is None for t in texts), False]))
        return pa.ListArray.from_arrays(offsets, pa.array(self.ids[at]))

    def encode(self, texts: list[str | None]) -> pa.ChunkedArray:
        """A list of piece ids for each text."""
        chunks, some, size = [], [], 0
        for text in texts:
            some.append(text)
            size += len(text or "")
            if size >= CHUNK_CHARS:
                chunks.append(self.chunk(some))
                some, size = [], 0
        return pa.chunked_array([*chunks, self.chunk(some)], pa.list_(pa.int32()))


def decode(ids: np.ndarray | None, pieces: Pieces) -> str | None:
    """The text of piece ids, without the space that encoding puts before it."""
    if ids is None:
        return None
    said = b"".join([pieces.output[i] for i in ids.tolist()])
    return said.decode("utf-8", "replace").removeprefix(" ")


def decode_all(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The text of each list of piece ids."""
    values, at = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array([decode(values[a:b] if there else None, pieces)
                     for a, b, there in zip(at[:-1], at[1:], ids.is_valid().to_pylist())],
                    pa.string())


def read_model(path: str) -> bytes:
    """The model file, read by the driver: some hundred kilobytes that every task needs."""
    with open(path, "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids",
             decoded: str | None = None) -> DataFrame:
    """``docs`` with an array column ``ids`` and, if named, the text ``decoded`` from it.

    Columns of those names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    result = "ids array<int>, decoded string" if decoded else "ids array<int>"

    @F.arrow_udf(result)
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value)
        encoder = Encoder(pieces)
        for batch in batches:
            columns = [encoder.encode(batch.to_pylist()).combine_chunks()]
            if decoded:
                columns.append(decode_all(columns[0], pieces))
            yield pa.StructArray.from_arrays(columns, ["ids", "decoded"][:len(columns)])

    done = docs.withColumn(ids, tokens.asNondeterministic()(F.col(text)))
    if decoded:
        done = done.withColumn(decoded, F.col(ids)["decoded"])
    return done.withColumn(ids, F.col(ids)["ids"])
