"""Language-model scores from an interpolated modified Kneser-Ney trigram model.

Training first numbers the distinct words, since small numbers take far less room
in shuffles than hashes. It then counts word triples in map tasks, block by block,
and merges them in Spark by the hash of the first two words, so that no frequent
word gathers its rows in one task, and all that a pair needs as a context is there
at once. How many words a pair follows comes from the merged triples, and sums for
words from the merged pairs. Each merged part becomes a file of sorted hashes with
their counts in the shared folder. Workers map these files into memory and look
whole blocks of text up by binary search, so a worker only holds the pages it touches.

Pairs and single words count by how many different words they follow. Two begin
marks stand before each text.

Words are lower-cased (A-Z) and cut at ASCII white space; every text ends in an
end mark, which is a token too. Null and empty texts are the end mark alone.
Repeated rows count as often as they occur. Without training texts every word
has probability one. Words are told apart by 48-bit hashes; pairs and triples lie
in groups of about 16, told apart there by 32 bits of their hashes.

The shared folder (``spark.checkpoint.dir``) must be mounted as a file system on
all machines. A model's files stay there for as long as its scores are needed.
"""

from __future__ import annotations

import math
import os
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import utf8
from tempora.sources.store import work_root

HASH_BITS = 48
#: No word holds white space, so these stand for no word.
BEGIN, END = (xxhash.xxh3_64_intdigest(mark) >> 64 - HASH_BITS for mark in (b" ", b"\n"))
#: Tokens that a worker counts or scores at once.
BLOCK_TOKENS = 1_600_000
#: Added to the hash of a word that training did not meet; no number of a word is as large.
UNKNOWN = np.uint64(2**62)
#: Bytes of text whose triples share one file.
PART_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Discounts:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, counts: list[int]) -> Discounts:
        """From how many entries occur once, twice, three and four times."""
        n1, n2, n3, n4 = (max(n, 1) for n in counts)
        y = n1 / (n1 + 2 * n2)
        found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        return cls(*(min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)))

    def taken_off(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, self.one, self.two, self.more])[np.minimum(counts, 3).astype(np.int64)]

    def chance(self, counts: np.ndarray, context: list[np.ndarray], shorter: np.ndarray) -> np.ndarray:
        """Discounted shares of ``counts`` in their contexts; what was taken off goes by ``shorter``, the chances in a shorter context."""
        total, ones, twos, more = context
        freed = self.one * ones + self.two * twos + self.more * more
        back_off = np.where(total > 0, freed / np.maximum(total, 1), 1.0)
        return (counts - self.taken_off(counts)) / np.maximum(total, 1) + back_off * shorter


@dataclass(frozen=True)
class Model:
    """Where a trained model lies, and its totals."""

    folder: str
    part_bits: int
    tokens: int
    words: int
    triples: Discounts
    pairs: Discounts
    singles: Discounts
    single_counts: tuple[int, int, int]  # words that follow one, two, and more different words
    distinct_pairs: int


def local_folder(uri: str) -> str:
    parsed = urlparse(uri)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"{uri}: models need a shared folder that is mounted on all machines")
    return unquote(parsed.path)


def hashes(text: bytes) -> np.ndarray:
    """Each word of ``text`` as a hash."""
    return np.array(list(map(xxhash.xxh3_64_intdigest, text.lower().split())), np.uint64) >> np.uint64(64 - HASH_BITS)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit key for each pair; for triples, ``before`` is the key of the first two."""
    key = before * np.uint64(0x9E3779B97F4A7C15) + word
    key ^= key >> np.uint64(29)
    key *= np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32))


def _blocks(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: all words and marks, the places of tokens among them, and which tokens start a text."""
    held: list[np.ndarray] = []
    n = 0
    begin, end = np.array([BEGIN, BEGIN], np.uint64), np.array([END], np.uint64)
    for text in texts:
        held += [begin, hashes(text), end]
        n += len(held[-2]) + 1
        if n >= BLOCK_TOKENS:
            yield _joined(held)
            held, n = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    line = np.concatenate(held)
    lengths = np.array([len(h) + 1 for h in held[1::3]])
    begins = np.cumsum(lengths + 2) - lengths - 2
    token = np.ones(len(line), bool)
    token[begins] = token[begins + 1] = False
    return line, np.flatnonzero(token), np.cumsum(lengths) - lengths


def _row_codes(columns: Sequence[np.ndarray], n: int) -> np.ndarray:
    """One number for each row of codes below ``n``, in the order of the rows."""
    rows, top = columns[0], n
    for column in columns[1:]:
        if top * n >= 2**63:
            kinds, rows = np.unique(rows, return_inverse=True)
            top = len(kinds)
        rows, top = rows * n + column, top * n
    return rows


def _kinds(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one row of each kind stands, in order, and the number of each row's kind."""
    kinds, codes = np.unique(rows, return_inverse=True)
    one = np.empty(len(kinds), np.int64)
    one[codes] = np.arange(len(rows))
    return one, codes


def _renumbered(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``known`` in ascending order, and ``codes`` to match."""
    order = np.argsort(known)
    return known[order], np.argsort(order)[codes]


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one row of each kind stands, in order, and the sums of each line of ``values`` over its kind."""
    order = np.argsort(rows)
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    return order[starts], np.add.reduceat(values[:, order], starts, axis=1)


def _pack_rows(columns: np.ndarray) -> bytes:
    """Columns of numbers, byte by byte; small when the first column is sorted."""
    columns = columns.astype("<i8", order="C")
    columns[0] = np.diff(columns[0], prepend=0)
    return zlib.compress(columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpack_rows(packed: bytes, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(n_columns, 8, -1)
    columns = planes.transpose(0, 2, 1).copy().view("<i8")[..., 0]
    columns[0] = np.cumsum(columns[0])
    return columns


def _dealt(keys: np.ndarray, part_bits: int, known: np.ndarray, grams: np.ndarray, values: np.ndarray, bits: int = 64) -> pd.DataFrame:
    """A row for each part of ``keys``: its words, and its grams (codes of these words) with their values."""
    order = np.argsort((keys >> np.uint64(bits - part_bits)).astype(np.min_scalar_type(2**part_bits - 1)), kind="stable")
    rows = []
    for part, own in _by_part(keys[order], part_bits, bits):
        kinds, codes = np.unique(grams[:, order[own]], return_inverse=True)
        columns = np.concatenate([codes.reshape(len(grams), -1), values[:, order[own]]])
        rows.append((part, _pack_rows(known[kinds][None]), _pack_rows(columns)))
    return pd.DataFrame(rows, columns=["part", "words", "grams"])


def _merged(frame: pd.DataFrame, n_words: int, n_values: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, distinct grams (codes of these words) and the sums of their values, from rows of one part."""
    words = [_unpack_rows(w, 1)[0].astype(np.uint64) for w in frame["words"]]
    known, codes = np.unique(np.concatenate(words), return_inverse=True)
    held = []
    for own, packed in zip(np.split(codes, np.cumsum([len(w) for w in words])[:-1]), frame["grams"]):
        held.append(_unpack_rows(packed, n_words + n_values))
        held[-1][:n_words] = own[held[-1][:n_words]]
    columns = np.concatenate(held, axis=1)
    one, sums = _summed(_row_codes(columns[:n_words], len(known)), columns[n_words:])
    return known, columns[:n_words, one], sums


def _by_part(sorted_hashes: np.ndarray, part_bits: int, bits: int = 64) -> Iterator[tuple[int, slice]]:
    """Each part that occurs, with the slice of ``sorted_hashes`` that belongs to it."""
    parts = (sorted_hashes >> np.uint64(bits - part_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(parts)]):
        yield int(parts[start]), slice(start, end)


def _save(folder: str, name: str, arrays: Sequence[np.ndarray]) -> None:
    """A file of ``arrays``, one after the other; complete or absent."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with open(attempt := f"{path}-{uuid.uuid4().hex}", "wb") as file:
        for array in arrays:
            file.write(np.ascontiguousarray(array).tobytes())
    os.replace(attempt, path)


def _write(folder: str, name: str, values: np.ndarray, groups: Sequence[np.ndarray] = ()) -> None:
    """A file with a line of ``values`` for each kind of value, and what finds a key's place in the lines.

    Few combinations of values occur, so each place has the number of its own in a list of them.
    """
    combined = _row_codes(list(values), int(values.max(initial=0)) + 1)
    one, codes = _kinds(combined)
    size = next(s for s in (1, 2, 4, 8) if len(one) <= 256**s)
    header = np.array([values.shape[1], len(one), size], "<u8")
    _save(folder, name, [header, values[:, one].T.astype("<f8"), *groups, codes.astype(f"<u{size}")])


def _grouped(keys: np.ndarray, n: int, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each key among ``n`` of one part, about 16 to a group, and the 32 bits that tell it apart there.

    Both come from the bits after those that the keys of a part may share.
    """
    bits = _group_bits(n)
    keys = keys << np.uint64(part_bits)
    return (keys >> np.uint64(64 - bits)).astype(np.int64), (keys >> np.uint64(32 - bits)).astype("<u4")


def _group_bits(n: int) -> int:
    return min(max(n.bit_length() - 4, 0), 32)


def _write_keyed(folder: str, name: str, keys: np.ndarray, values: np.ndarray, part_bits: int) -> None:
    """A file of ``values`` by 64-bit keys, of which it keeps where each group starts and 32 bits each."""
    order = np.argsort(keys << np.uint64(part_bits))
    group, rest = _grouped(keys[order], len(keys), part_bits)
    starts = np.searchsorted(group, np.arange(2 ** _group_bits(len(keys)) + 1))
    _write(folder, name, values[:, order], [starts.astype("<u4"), rest])


class Vocabulary:
    """Numbers for the words of the training texts, from one file of sorted hashes for each part."""

    def __init__(self, folder: str, part_bits: int):
        self.folder, self.part_bits = folder, part_bits
        self.part = lru_cache(maxsize=None)(self._open)

    def _open(self, part: int) -> np.ndarray:
        path = f"{self.folder}/vocabulary-{part}"
        return np.memmap(path, "<u8", "r") if os.path.exists(path) else np.empty(0, "<u8")

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, whose last bits are its part; ``hashes`` are sorted."""
        found = hashes + UNKNOWN
        for part, own in _by_part(hashes, self.part_bits, HASH_BITS):
            known = self.part(part)
            if len(known):
                place = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
                number = place.astype(np.uint64) << np.uint64(self.part_bits) | np.uint64(part)
                found[own] = np.where(known[place] == hashes[own], number, found[own])
        return found


def _as_context(counts: np.ndarray) -> list[np.ndarray]:
    """What the discounts of a context need: the sum of counts, and how many are one, two, and more."""
    return [counts, counts == 1, counts == 2, counts > 2]


def _frequencies(counts: np.ndarray) -> list[int]:
    """How many are one, two, three and four."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def train(docs: DataFrame, text_column: str = "text") -> Model:
    """A model of all ``docs``."""
    folder = f"{local_folder(work_root(docs.sparkSession))}/ngrams-{uuid.uuid4().hex}"
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    part_bits = max(0, math.ceil(math.log2(max(size, 1) / PART_BYTES)))

    def words_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for line, _, _ in _blocks(text for frame in frames for text in frame["text"]):
            known = np.unique(line)
            rows = [(part, _pack_rows(known[None, own])) for part, own in _by_part(known, part_bits, HASH_BITS)]
            yield pd.DataFrame(rows, columns=["part", "words"])

    def number(frame: pd.DataFrame) -> pd.DataFrame:
        known = np.unique(np.concatenate([_unpack_rows(w, 1)[0] for w in frame["words"]]))
        _save(folder, f"vocabulary-{frame['part'].iloc[0]}", [known.astype("<u8")])
        return pd.DataFrame({"words": [len(known)]})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(folder, part_bits)
        for line, places, _ in _blocks(text for frame in frames for text in frame["text"]):
            known, codes = np.unique(line, return_inverse=True)
            known, codes = _renumbered(vocabulary.numbers(known), codes)
            grams = np.stack([codes[places - 2], codes[places - 1], codes[places]])
            one, counts = _summed(_row_codes(grams, len(known)), np.ones((1, len(places)), np.int64))
            grams = grams[:, one]
            first, second, _ = known[grams]
            yield _dealt(pair_keys(first, second), part_bits, known, grams, counts)

    def merge_triples(frame: pd.DataFrame) -> pd.DataFrame:
        known, grams, (counts,) = _merged(frame, 3, 1)
        first, second, words = known[grams]
        _write_keyed(folder, f"triples-{frame['part'].iloc[0]}", pair_keys(pair_keys(first, second), words), counts[None], part_bits)
        one, contexts = _summed(_row_codes(grams[:2], len(known)), np.stack(_as_context(counts)))
        _write_keyed(folder, f"contexts-{frame['part'].iloc[0]}", pair_keys(*known[grams[:2, one]]), contexts, part_bits)
        other, ends = _summed(_row_codes(grams[1:], len(known)), np.stack([np.ones_like(counts), counts]))
        pairs = grams[1:, other]
        dealt = _dealt(pair_keys(*known[pairs]), part_bits, known, pairs, ends)
        return dealt.assign(frequencies=[_frequencies(counts) + [0] * 4] + [[0] * 8] * (len(dealt) - 1))

    def merge_pairs(frame: pd.DataFrame) -> pd.DataFrame:
        known, pairs, (follows, counts) = _merged(frame, 2, 2)
        _write_keyed(folder, f"pairs-{frame['part'].iloc[0]}", pair_keys(*known[pairs]), follows[None], part_bits)
        values = np.zeros((6, len(known)), np.int64)
        for line, (by, own) in enumerate([*((pairs[0], v) for v in _as_context(follows)), (pairs[1], follows > 0), (pairs[1], counts)]):
            np.add.at(values[line], by, own.astype(np.int64))
        dealt = _dealt(known & np.uint64(2**part_bits - 1), part_bits, known, np.arange(len(known))[None], values, part_bits)
        found = np.sum(frame["frequencies"].tolist(), axis=0) + np.array([0] * 4 + _frequencies(follows))
        return dealt.assign(frequencies=[found.tolist()] + [[0] * 8] * (len(dealt) - 1))

    def merge_words(frame: pd.DataFrame) -> pd.DataFrame:
        known, (words,), sums = _merged(frame, 1, 6)
        places = (known[words] >> np.uint64(part_bits)).astype(np.int64)
        by_place = np.zeros((6, len(Vocabulary(folder, part_bits).part(frame["part"].iloc[0]))), np.int64)
        by_place[:, places] = sums
        _write(folder, f"words-{frame['part'].iloc[0]}", by_place)
        followed, counts = sums[4:]
        figures = [int((followed > 0).sum()), int(counts.sum()), int(followed.sum()), *_frequencies(followed)]
        return pd.DataFrame([[*figures, *np.sum(frame["frequencies"].tolist(), axis=0)]], columns=names)

    names = ["words", "tokens", "pairs", *(f"{kind}{k}" for kind in "stp" for k in (1, 2, 3, 4))]
    row = "part bigint, words binary, grams binary"
    texts = docs.select(utf8(text_column).alias("text"))
    texts.mapInPandas(words_of, "part bigint, words binary").groupBy("part").applyInPandas(number, "words bigint").agg(F.sum("words")).first()
    triples = texts.mapInPandas(count, row)
    pairs = triples.groupBy("part").applyInPandas(merge_triples, f"{row}, frequencies array<bigint>")
    words = pairs.groupBy("part").applyInPandas(merge_pairs, f"{row}, frequencies array<bigint>")
    totals = words.groupBy("part").applyInPandas(merge_words, ", ".join(f"{n} bigint" for n in names))
    t = totals.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)).first()
    return Model(
        folder,
        part_bits,
        t["tokens"],
        t["words"],
        *(Discounts.of([t[f"{kind}{k}"] for k in (1, 2, 3, 4)]) for kind in "tps"),
        (t["s1"], t["s2"], t["words"] - t["s1"] - t["s2"]),
        t["pairs"],
    )


class MappedModel:
    """A model's files, mapped into memory as they are needed."""

    def __init__(self, model: Model):
        self.model = model
        self.vocabulary = Vocabulary(model.folder, model.part_bits)
        self.part = lru_cache(maxsize=None)(self._open)

    def _open(self, name: str, width: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """How many places there are, the list of combinations, what finds a key's place, and the number of each place's own."""
        path = f"{self.model.folder}/{name}"
        if not os.path.exists(path):  # no training text had a word in this part
            return 0, np.empty((0, width)), np.empty(0, "<u4"), np.empty(0, "<u1")
        data = np.memmap(path, np.uint8, "r")
        n, rows, size = data[:24].view("<u8").tolist()
        values, groups, codes = np.split(data[24:], [8 * width * rows, len(data) - 24 - size * n])
        return n, values.view("<f8").reshape(rows, width), groups.view("<u4"), codes.view(f"<u{size}")

    def word_sums(self, numbers: np.ndarray) -> np.ndarray:
        """The sums for each word, one line for each kind of value, zero where unknown."""
        found = np.zeros((len(numbers), 6))
        known = np.flatnonzero(numbers < UNKNOWN)
        parts = numbers[known] & np.uint64(2**self.model.part_bits - 1)
        order = np.argsort(parts, kind="stable")
        for part, own in _by_part(parts[order], self.model.part_bits, self.model.part_bits):
            _, values, _, codes = self.part(f"words-{part}", 6)
            at = known[order[own]]
            found[at] = values[codes[numbers[at] >> np.uint64(self.model.part_bits)]]
        return found.T

    def look_up(self, name: str, keys: np.ndarray, width: int, dealt_by: np.ndarray | None = None) -> np.ndarray:
        """The values of ``keys``, one line for each kind of value, zero where unknown.

        ``dealt_by``: the hashes that decide in which part each key lies, if not the keys.
        """
        bits = self.model.part_bits
        dealt_by = keys if dealt_by is None else dealt_by
        found = np.zeros((len(keys), width))
        # By part, then as the part's file is ordered.
        shift = np.uint64(64 - bits)
        order = np.argsort(dealt_by >> shift << shift | keys << np.uint64(bits) >> np.uint64(bits))
        for part, own in _by_part(dealt_by[order], bits):
            n, values, groups, codes = self.part(f"{name}-{part}", width)
            if not n:
                continue
            group, wanted = _grouped(keys[order[own]], n, bits)
            starts, rest = groups[:-n], groups[-n:]
            place, end = starts[group].astype(np.int64), starts[group + 1].astype(np.int64)
            last = end - 1
            while (place < end).any():  # binary search in all groups at once
                middle = (place + end) // 2
                before = (place < end) & (rest[np.minimum(middle, n - 1)] < wanted)
                place, end = np.where(before, middle + 1, place), np.where(before, end, np.minimum(middle, end))
            at = np.minimum(place, n - 1)
            found[order[own]] = np.where(((place <= last) & (rest[at] == wanted))[:, None], values[codes[at]], 0)
        return found.T

    def scores(self, line: np.ndarray, places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: known tokens, the plain unigram score and the model's, as log10."""
        m = self.model
        known, codes = np.unique(line, return_inverse=True)
        known = self.vocabulary.numbers(known)
        *context, followed, counts = self.word_sums(known)
        left_over = np.array([m.singles.one, m.singles.two, m.singles.more]) @ np.array(m.single_counts)
        uniform = (left_over / m.distinct_pairs if m.distinct_pairs else 1.0) / (m.words + 1)
        single = (followed - m.singles.taken_off(followed)) / max(m.distinct_pairs, 1) + uniform

        pairs, pair_at = np.unique(codes[:-1] * len(known) + codes[1:], return_inverse=True)  # pair_at: by place of the first word
        first, second = pairs // len(known), pairs % len(known)
        keys = pair_keys(known[first], known[second])
        pair_context = self.look_up("contexts", keys, 4)
        (follows,) = self.look_up("pairs", keys, 1)
        double = m.pairs.chance(follows, [c[first] for c in context], single[second])

        one, triple_of = _kinds(pair_at[places - 2] * len(known) + codes[places])
        before, after, words = pair_at[places[one] - 2], pair_at[places[one] - 1], codes[places[one]]
        (seen,) = self.look_up("triples", pair_keys(keys[before], known[words]), 1, dealt_by=keys[before])
        chance = m.triples.chance(seen, [c[before] for c in pair_context], double[after])

        base = np.log10((counts + 0.5) / (m.tokens + 0.5 * (m.words + 1)))
        tokens = codes[places]
        per_text = lambda values: np.add.reduceat(values, starts)
        return per_text((counts > 0).astype(np.int64)[tokens]), per_text(base[tokens]), per_text(np.log10(chance)[triple_of])


@lru_cache(maxsize=1)
def mapped(model: Model) -> MappedModel:
    """One mapping per worker."""
    return MappedModel(model)


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Every input row as struct ``document``, with struct ``scores``.

    n_tokens counts words and the end mark, n_known those that training met.
    base_score is the log10 probability under smoothed word frequencies, score
    that under the model.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    @F.pandas_udf("n_tokens bigint, n_known bigint, base_score double, score double")
    def scores(texts: pd.Series) -> pd.DataFrame:
        blocks = []
        for line, places, starts in _blocks(iter(texts)):
            lengths = np.diff(starts, append=len(places))
            blocks.append(pd.DataFrame(dict(zip(names, (lengths, *mapped(model).scores(line, places, starts))))))
        return pd.concat(blocks, ignore_index=True) if blocks else pd.DataFrame(columns=names)

    return docs.select(F.struct("*").alias("document"), scores.asNondeterministic()(utf8(text_column)).alias("scores"))
