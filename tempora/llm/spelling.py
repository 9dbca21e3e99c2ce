"""Groups spelling variants of words: each word points to a far more frequent one an edit away.

Two words are near if one inserted, deleted or replaced code point makes them
equal. Near words are found by scanning the sorted vocabulary. For one query
word, the rows of the edit matrix belong to prefixes of the scanned word, so the
next word reuses the rows of the prefix it shares with the last one. Only the
three cells around the diagonal can stay within one edit. Once a prefix is over
one edit, all words with that prefix are skipped.

Near words share their first half or their second half. So the vocabulary is
scanned twice, once sorted by the words and once by the reversed words, and each
query needs only the later words that share its first half.

The sorted vocabulary is cut into blocks of about ``BLOCK_WORDS`` words, one in
memory at a time. A query goes to the blocks its range touches, except those
whose common prefix is over one edit, and queries are streamed past the block.
So words that share a long beginning, however many, spread over many tasks.

Null words are left out; an empty vocabulary gives no rows. Repeated words are
counted together. Columns other than the word are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import quoted, saved

BLOCK_WORDS = 20_000
#: Sorts after every character, to find the end of a prefix's range.
LAST = "\U0010ffff"
#: Let the band reach over the end of a query.
FILLERS = "\0\0\0"
#: The band around the diagonal: edits between a word so far and as many letters
#: of the query less one, exactly, and plus one. Two stands for two and more.
BANDS = list(product(range(3), repeat=3))
BEGUN, EQUAL, OVER = BANDS.index((2, 0, 1)), BANDS.index((1, 0, 1)), BANDS.index((2, 2, 2))


def _next_band(band: tuple[int, ...], same: tuple[int, ...]) -> int:
    """The band's next row, as a place in ``BANDS``; ``same``: which three letters of the query equal the word's next."""
    left, middle, right = band
    left = min(left + 1 - same[0], middle + 1)
    middle = min(middle + 1 - same[1], right + 1, left + 1)
    return BANDS.index((min(left, 2), min(middle, 2), min(right + 1 - same[2], middle + 1, 2)))


#: For each row of the band and each outcome of comparing three letters, the next row.
NEXT = [[_next_band(band, same) for same in product(range(2), repeat=3)] for band in BANDS]


def shared_prefix(a: str, b: str) -> int:
    for n, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return n
    return min(len(a), len(b))


def first_half(word: str) -> str:
    """What near words with their edit in the second half share with ``word``."""
    return word[: (len(word) - 1) // 2]


def near_places(word: str, words: list[str], shared: list[int]) -> Iterator[int]:
    """Places of words after ``word`` in the sorted ``words`` that share its first half and are one edit away.

    ``shared`` holds how many letters each of ``words`` shares with the one before.
    """
    place, stop = bisect_right(words, word), bisect_left(words, first_half(word) + LAST)
    if place >= stop:
        return
    query, length = word + FILLERS, len(word)
    depth = shared_prefix(word, words[place])
    rows = [BEGUN] + [EQUAL] * depth
    while place < stop:
        other, row = words[place], rows[depth]
        for letter in other[depth:]:
            row = NEXT[row][4 * (query[depth - 1] == letter) + 2 * (query[depth] == letter) + (query[depth + 1] == letter)]
            depth += 1
            if row == OVER:
                place = bisect_left(words, other[:depth] + LAST, place + 1, stop)
                break
            rows.append(row)
        else:
            if abs(length - depth) < 2 and BANDS[row][length - depth + 1] == 1:
                yield place
            place += 1
        if place < stop:
            depth = shared[place]
            del rows[depth + 1 :]


def touched_blocks(word: str, least: list[str], greatest: list[str]) -> list[int]:
    """The blocks, given by their least and greatest words, where :func:`near_places` may find something."""
    block, stop = max(0, bisect_right(least, word) - 1), bisect_left(least, first_half(word) + LAST)
    query, found = word + FILLERS, []
    while block < stop:
        prefix, row, after = least[block][: shared_prefix(least[block], greatest[block])], BEGUN, block + 1
        for depth, letter in enumerate(prefix[: len(word) + 2]):
            row = NEXT[row][4 * (query[depth - 1] == letter) + 2 * (query[depth] == letter) + (query[depth + 1] == letter)]
            if row == OVER:
                after = max(after, bisect_left(least, prefix[: depth + 1] + LAST, after, stop) - 1)
                break
        else:
            if greatest[block] > word:
                found.append(block)
        block = after
    return found


class NearWords:
    """The near words met so far of each word: how many, and the most frequent one."""

    def __init__(self):
        self.found: dict[str, tuple[int, int, str]] = {}

    def add(self, word: str, other: str, n: int) -> None:
        near, best, most = self.found.get(word, (0, 0, ""))
        self.found[word] = (near + 1, *min((best, most), (-n, other)))

    def frame(self) -> pd.DataFrame:
        rows = [(word, near, -best, most) for word, (near, best, most) in self.found.items()]
        self.found = {}
        return pd.DataFrame(rows, columns=["word", "n_near", "near_n", "near_word"])


def _scan(reversed_words: bool):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, words, counts, shared, near = None, [], [], [], NearWords()
        for batch in batches:
            for block, asks, word, n in zip(batch["block"], batch["asks"], batch["key"], batch["n"]):
                if block != current:
                    current, words, counts, shared = block, [], [], []
                if not asks:
                    shared.append(shared_prefix(words[-1], word) if words else 0)
                    words.append(word)
                    counts.append(n)
                    continue
                for place in near_places(word, words, shared):
                    a, b = (word[::-1], words[place][::-1]) if reversed_words else (word, words[place])
                    # A pair counts in one of the two scans: the one whose half it shares as written.
                    if (shared_prefix(a, b) < min(len(a), len(b)) // 2) == reversed_words:
                        near.add(a, b, counts[place])
                        near.add(b, a, n)
            yield near.frame()

    return scan


def _near_half(vocabulary: DataFrame, blocks: int, reversed_words: bool) -> DataFrame:
    """Per word with near words in one of the two orders: how many, and the most frequent one; a word may have several rows."""
    key = F.reverse("word") if reversed_words else F.col("word")
    members = saved(
        vocabulary.select(key.alias("key"), "n").repartitionByRange(blocks, "key").withColumn("block", F.spark_partition_id())
    )
    ends = members.groupBy("block").agg(F.min("key").alias("least"), F.max("key").alias("greatest")).orderBy("least").collect()
    numbers, least, greatest = zip(*ends) if ends else ((), (), ())

    @F.pandas_udf("array<int>")
    def targets(words: pd.Series) -> pd.Series:
        return words.map(lambda word: [numbers[b] for b in touched_blocks(word, least, greatest)])

    asking = members.select(F.explode(targets("key")).alias("block"), F.lit(True).alias("asks"), "key", "n")
    rows = members.select("block", F.lit(False).alias("asks"), "key", "n").unionByName(asking)
    return (
        rows.repartition(blocks, "block")
        .sortWithinPartitions("block", "asks", "key")
        .mapInPandas(_scan(reversed_words), "word string, n_near long, near_n long, near_word string")
    )


def letter_runs(text: Column, least_chars: int) -> Column:
    """All longest runs of Latin letters in ``text`` with ``least_chars`` or more, A-Z lower-cased, as an array."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least_chars},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def count_words(words: DataFrame, least_chars: int = 7, least_count: int = 2, word_column: str = "word") -> DataFrame:
    """(word, n): how often each word of ``words`` occurs, without short and rare ones."""
    word = quoted(word_column).alias("word")
    return words.select(word).where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word of (word, form) ends when forms are followed; each round doubles the steps taken."""
    reached = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        reached = joined.drop("next")
        if joined.where("next is not null").isEmpty():
            return reached


def group_variants(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """Each word of ``vocabulary`` (word, n) with its form and root.

    ``n_near`` counts the near words. ``form`` is the most frequent of them, the
    first in code-point order among equals, if it occurs at least ``times`` times as
    often as the word, and ``form_n`` its count; both are null otherwise. ``root`` is
    the last word that forms lead to, or the word itself.
    """
    vocabulary = saved(vocabulary)
    blocks = 1 + vocabulary.count() // BLOCK_WORDS
    found = _near_half(vocabulary, blocks, False).unionByName(_near_half(vocabulary, blocks, True))
    nearest = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word"))).alias("most")
    )
    frequent = -F.col("most.less") >= times * F.col("n")
    judged = saved(
        vocabulary.join(nearest, "word", "left").select(
            "word",
            F.when(frequent, F.col("most.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("most.less")).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
