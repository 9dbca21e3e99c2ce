"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
dealt to tasks by hash; each task packs blocks of bounded size: best fit on
descending lengths first, then a local search that exchanges pieces between
underfull sequences. An exchange moves tokens from the emptier to the fuller
sequence (up to two pieces for none, one or two), which raises the sum of squared
fills, until the emptiest sequence is empty and can go. All sequences with room
take part, in their block first and then with those of other blocks.

A null or empty text has the end mark alone and is packed like any other. Rows
with the same id are packed each on their own. An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.bpe import encode_texts
from tempora.llm.text import quoted, saved

#: Pieces that one task packs together.
BLOCK_PIECES = 100_000


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``: each piece, longest first, to the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r tokens
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            found = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, found = capacity, len(bins)
            bins.append([])
        bins[found].append(piece)
        if room > length:
            by_room[room - length].append(found)
            rooms |= 1 << (room - length)
    return bins


def _offers(lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """The sums that none, one or two of a bin's pieces reach, each with their lengths."""
    distinct, twice = set(lengths), {x for x, same in groupby(lengths) if len([*same]) > 1}
    offers: dict[int, tuple[int, ...]] = {x + y: (x, y) for x, y in combinations(distinct, 2)}
    return offers | {2 * x: (x, x) for x in twice} | {x: (x,) for x in distinct} | {0: ()}


class OpenBins:
    """Bins with room, found by the sums that their pieces reach, for exchanges among all of them."""

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.capacity = capacity
        self.pieces = [sorted((lengths[p], p) for p in b) for b in bins]
        self.fill = [sum(length for length, _ in b) for b in self.pieces]
        self.offers: dict[int, dict[int, tuple[int, ...]]] = {}
        self.reopen()

    def reopen(self) -> None:
        """Let every bin with pieces and room take part (again)."""
        self.offers = {n: _offers([x for x, _ in self.pieces[n]]) for n, fill in enumerate(self.fill) if 0 < fill < self.capacity}
        self.emptiest = [(self.fill[n], n) for n in self.offers]
        heapify(self.emptiest)
        # By sum, heaps of (fill, bin) that may hold outdated entries.
        self.holders: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        for entry in self.emptiest:
            for total in self.offers[entry[1]]:
                self.holders[total].append(entry)
        self.room = np.zeros(self.capacity + 1, np.int64)  # the most room of an open bin that offers a sum
        for total, heap in enumerate(self.holders):
            heapify(heap)
            self._look_again(total)

    def _look_again(self, total: int) -> None:
        heap = self.holders[total]
        while heap and not (self._is_open(heap[0]) and total in self.offers[heap[0][1]]):
            heappop(heap)
        self.room[total] = self.capacity - heap[0][0] if heap else 0

    def _is_open(self, entry: tuple[int, int]) -> bool:
        fill, number = entry
        return number in self.offers and self.fill[number] == fill

    def next_giver(self) -> int | None:
        """The emptiest open bin, closed so that it takes no more."""
        while self.emptiest:
            entry = heappop(self.emptiest)
            if self._is_open(entry):
                for total in self.offers.pop(entry[1]):
                    self._look_again(total)
                return entry[1]
        return None

    def give(self, giver: int) -> bool:
        """Make the exchange that moves most tokens from ``giver`` to an open bin; False when there is none."""
        own = _offers([x for x, _ in self.pieces[giver]])
        sums = np.array([*own])
        back = np.flatnonzero(self.room)
        moved = sums[:, None] - back
        moved[(moved > self.room[back]) | (moved < 0)] = 0
        if not moved.any():
            return False
        row, column = divmod(int(moved.argmax()), len(back))
        given, returned, tokens = int(sums[row]), int(back[column]), int(moved[row, column])
        taker = self.holders[returned][0][1]
        before = self.offers.pop(taker)
        for source, target, lengths in ((giver, taker, own[given]), (taker, giver, before[returned])):
            for length in lengths:
                insort(self.pieces[target], self.pieces[source].pop(bisect_left(self.pieces[source], (length, -1))))
        self.fill[giver] -= tokens
        self.fill[taker] += tokens
        after = {}
        if self.fill[taker] < self.capacity:
            after = self.offers[taker] = _offers([x for x, _ in self.pieces[taker]])
            heappush(self.emptiest, (self.fill[taker], taker))
            for total in after:
                heappush(self.holders[total], (self.fill[taker], taker))
        for total in before.keys() | after.keys():
            self._look_again(total)
        return True


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """``bins`` after the local search, without those that it emptied.

    In turn, the emptiest bin gives what it can to the fuller ones. The search
    ends when no bin can give any more, or no fewer bins can do.
    """
    least = -(-sum(lengths) // capacity)
    search, left, moving = OpenBins(bins, lengths, capacity), len(bins), True
    while moving and left > least:
        moving = False
        while left > least and (giver := search.next_giver()) is not None:
            while search.fill[giver] and search.give(giver):
                moving = True
            left -= not search.fill[giver]
        search.reopen()
    return [[p for _, p in held] for held in search.pieces if held]


def _blocks(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Blocks of about ``size`` rows; rows that follow each other with one sequence_id stay together."""
    held: list[pd.DataFrame] = []
    rows = 0
    for frame in frames:
        held.append(frame)
        rows += len(frame)
        if rows >= size:
            block = pd.concat(held, ignore_index=True)
            last = (block["sequence_id"] == block["sequence_id"].iloc[-1]).to_numpy()
            if not last.all():
                yield block[~last].reset_index(drop=True)
            held, rows = [block[last]], int(last.sum())
    if rows:
        yield pd.concat(held, ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a packed sequence.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``. Places in a
    sequence are gapless from 0. Sequence ids are unique, not consecutive.
    Sequences that have room when their block is packed meet those of other
    blocks in a second search.
    """
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name not in ("sequence_id", "offset")]
    schema = ", ".join([*kept, "sequence_id bigint", "offset bigint", "__room bigint"])

    def pack(first_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            next_id = first_id + (TaskContext.get().partitionId() << 40)
            for block in _blocks(frames, block_pieces):
                lengths = block["length"].tolist()
                if first_id:
                    ids = block["sequence_id"].to_numpy()
                    bins = [b.tolist() for b in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(ids)) + 1)]
                else:
                    bins = best_fit(lengths, capacity)
                bins = empty_bins(bins, lengths, capacity)
                order = np.concatenate([np.array(b) for b in bins])
                sizes = np.array([len(b) for b in bins])
                sorted_lengths = block["length"].to_numpy()[order]
                ends = np.cumsum(sorted_lengths)
                starts = ends - sorted_lengths
                first, last = np.cumsum(sizes) - sizes, np.cumsum(sizes) - 1
                yield block.iloc[order].assign(
                    sequence_id=next_id + np.repeat(np.arange(len(bins)), sizes),
                    offset=starts - np.repeat(starts[first], sizes),
                    __room=np.repeat(capacity - ends[last] + starts[first], sizes),
                )
                next_id += len(bins)

        return packed

    dealt = pieces.drop("sequence_id", "offset")
    keys = [quoted(c) for c in dealt.columns]
    dealt = dealt.repartition(F.xxhash64(*keys)).sortWithinPartitions(*keys)
    # Each piece is its own group until it has a place.
    single = dealt.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "__room": F.lit(0).cast("long")})
    packed = saved(single.mapInPandas(pack(0), schema))
    rests = packed.where("__room > 0").repartition(F.xxhash64("sequence_id")).sortWithinPartitions("sequence_id", "offset")
    return packed.where("__room = 0").unionByName(rests.mapInPandas(pack(1 << 62), schema)).drop("__room")


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    Columns: doc_id, piece (from 0), start, length, ids (packed, 32 bits each).
    """
    end = int(end_id).to_bytes(4, "little")
    encoded = encode_texts(docs, tokenizer_path).select("doc_id", F.concat("ids", F.lit(end)).alias("ids"))
    tokens = (F.octet_length("ids") / 4).cast("int")
    cut = encoded.select("doc_id", "ids", F.posexplode(F.sequence(F.lit(0), tokens - 1, F.lit(capacity))).alias("piece", "start"))
    ids = F.substring("ids", F.col("start") * 4 + 1, F.lit(4 * capacity))
    return cut.select(
        "doc_id", "piece", F.col("start").cast("long").alias("start"), (F.octet_length(ids) / 4).cast("long").alias("length"), ids.alias("ids")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = document_pieces(docs, tokenizer_path, capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
