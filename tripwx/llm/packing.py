"""Packing documents into few training sequences of bounded length.

What matters for packing is how many pieces have each length, and lengths are
bounded by the capacity.  So the plan is made from these counts, in three steps:

* dominance: a set of up to three pieces that no other filling of a sequence with
  the same piece can beat is fixed for good, as often as the counts allow, which
  leaves a smaller instance with the same optimum;
* best fit: the rest goes from the longest to the shortest into the fullest
  sequence that still has room;
* every piece finds its place by its rank among the pieces, in Spark.

The plan's size depends on the capacity alone, never on the number of pieces.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.llm.common import saved, with_rank

CAPACITY = 2048
#: The token that ends every document.
END = 0
#: The words that byte-level tokenizers merge within; possessive, so that no text is read twice.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

PIECE = "piece: int, start: long, length: int, ids_crc32: long"


@functools.lru_cache(maxsize=1)
def _tokenizer(spec: str) -> tiktoken.Encoding:
    """The encoder of a byte-level tokenizer file, whose merged tokens are numbered in the order they were learnt."""
    spec = json.loads(spec)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("tokenizer file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: only the first may be shorter than ``capacity``."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(text: Column, spec: str, capacity: int = CAPACITY, with_ids: bool = False) -> Column:
    """The pieces of every text's token ids and the end token; null counts as empty, which is the end token alone.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit
    numbers; ``with_ids`` adds the ids themselves.
    """

    @F.arrow_udf(f"array<struct<{PIECE}{', ids: array<int>' if with_ids else ''}>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder, rows, ids, ends = _tokenizer(spec), [], [], [0]
        for text in texts:
            own = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
            for k, (start, length) in enumerate(cut(len(own), capacity)):
                part = own[start : start + length]
                rows.append((k, start, length, zlib.crc32(part)))
                if with_ids:
                    ids.append(part.astype(np.int32))
            ends.append(len(rows))
        flat = np.array(rows, np.int64).reshape(-1, 4).T
        columns = {"piece": pa.array(flat[0], pa.int32()), "start": pa.array(flat[1]), "length": pa.array(flat[2], pa.int32()), "ids_crc32": pa.array(flat[3])}
        if with_ids:
            columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))

    return pieces(text)


def _smallest(counts: np.ndarray, n: int) -> list[int]:
    """The ``n`` smallest pieces; fewer if there are no more."""
    lengths = np.flatnonzero(counts)[:n]
    return np.repeat(lengths, np.minimum(counts[lengths], n))[:n].tolist()


def _longest(counts: np.ndarray, room: int) -> int:
    """The longest piece within ``room``, or 0."""
    left = np.flatnonzero(counts[: room + 1])
    return int(left[-1]) if len(left) else 0


def _fullest_pair(counts: np.ndarray, room: int, above: int) -> int:
    """The greatest sum within ``room`` of two pieces that are both longer than ``above``, or 0."""
    lengths = above + 1 + np.flatnonzero(counts[above + 1 : room + 1])
    other = np.searchsorted(lengths, np.minimum(lengths, room - lengths), side="right") - 1
    other -= (other == np.arange(len(lengths))) & (counts[lengths] < 2)
    return int((lengths + lengths[other])[other >= 0].max(initial=0))


def dominating(counts: np.ndarray, length: int, capacity: int) -> tuple[int, ...]:
    """A sequence's filling with a piece of ``length`` that some best packing has; () if none is proven.

    A filling dominates others with the same piece if their remaining pieces
    can be dealt to its own remaining ones without exceeding their lengths:
    swapping them never takes a further sequence.
    """
    counts, room = counts.copy(), capacity - length
    counts[length] -= 1
    mate = _longest(counts, room)
    if not mate:
        return (length,)
    fitting = int((np.cumsum(_smallest(counts, 3)) <= room).sum())
    if mate == room or fitting == 1:
        return length, mate
    if fitting == 3:
        return ()
    # Of any two others the longer is at most ``mate``, and the shorter at most ``third``, or else both count against ``mate``.
    counts[mate] -= 1
    third = _longest(counts, room - mate)
    counts[mate] += 1
    if _fullest_pair(counts, room, third) > mate:
        return ()
    return (length, mate, third) if third else (length, mate)


class Plan:
    """Where the pieces of each length go.

    One step (length, rank, each, sequence, offset) says that from the
    ``rank``-th piece of a length on, ``each`` of them stand side by side from
    ``offset`` on in every sequence from ``sequence`` on.
    """

    def __init__(self, counts: np.ndarray, capacity: int = CAPACITY):
        self.total, self.counts, self.capacity = counts, counts.copy(), capacity
        self.steps: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._fix()
        self.fixed = self.sequences
        self._fit()

    def _place(self, length: int, times: int, each: int, sequence: int, offset: int) -> None:
        self.steps.append((length, int(self.total[length] - self.counts[length]), each, sequence, offset))
        self.counts[length] -= times

    def _fix(self) -> None:
        """Fixes dominating fillings until none is left."""
        changed = True
        while changed:
            changed = False
            for length in np.flatnonzero(self.counts)[::-1].tolist():
                while self.counts[length] and (filling := dominating(self.counts, length, self.capacity)):
                    # With four of each length to spare, the same proof holds again.
                    times = max(1, min((int(self.counts[k]) - 4) // n for k, n in Counter(filling).items()))
                    offset = 0
                    for part in filling:
                        self._place(part, times, 1, self.sequences, offset)
                        offset += part
                    self.sequences += times
                    changed = True

    def _fit(self) -> None:
        """Puts the rest, the longest first, where the least room is left."""
        room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in np.flatnonzero(self.counts)[::-1].tolist():
            while n := int(self.counts[length]):
                left = min((k for k, some in room.items() if some and k >= length), default=self.capacity)
                each = min(n, left // length)
                if room[left]:
                    sequence, times = room[left].pop()
                else:
                    sequence, times = self.sequences, n // each
                    self.sequences += times
                used = min(times, n // each)
                if used < times:
                    room[left].append((sequence + used, times - used))
                self._place(length, used * each, each, sequence, self.capacity - left)
                room[left - each * length].append((sequence, used))


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, so that no sequence exceeds ``capacity`` and few are needed.

    ``length`` lies between 1 and ``capacity``.  Pieces of a sequence follow
    each other without gaps.  ``keys`` should tell pieces apart, but may be null or repeated.
    """
    ranked = with_rank(pieces, ["length", *keys], "_rank")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in ranked.groupBy("length").count().collect():
        counts[length] = n
    shorter = np.cumsum(counts) - counts
    steps = np.array(Plan(counts, capacity).steps, np.int64).reshape(-1, 5)
    steps[:, 1] += shorter[steps[:, 0]]
    length, first, each, sequence, offset = steps[np.argsort(steps[:, 1])].T

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        step = np.searchsorted(first, rank, side="right") - 1
        above, beside = np.divmod(rank - first[step], each[step])
        return pa.StructArray.from_arrays([pa.array(sequence[step] + above), pa.array(offset[step] + beside * length[step])], ["sequence_id", "offset"])

    return ranked.withColumn("_at", place("_rank")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def packed_documents(documents: DataFrame, spec: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every piece of every document (key, piece, start, length, ids_crc32) with its place in a sequence.

    Texts are encoded once; what follows reads only their pieces.
    """
    pieces = documents.select(key, F.explode(token_pieces(F.col(text), spec, capacity, with_ids)).alias("_piece"))
    return pack(saved(pieces.select(key, "_piece.*"), "pieces"), [key, "piece"], capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of pieces that carry their ids: the rows to train on."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(inside, lambda part: part["ids"])).alias("ids"))
