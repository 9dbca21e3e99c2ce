"""Quality rules from tokeniser fertility.

A public vocabulary splits clean text of a language into pieces of a typical
length. Text in the wrong case, symbol noise, foreign scripts or endless
repetition shows in three figures per document:

* characters per token,
* the share of tokens that fall back to single bytes,
* the entropy of the tokens, in bits.

:func:`learn_bands` takes quartiles of each figure over the distinct texts of a
language, so that a text with many copies weighs no more than any other; a document
outside ``width`` robust standard deviations around the median is rejected.
:func:`judge` adds plain counts of words, symbols and repetition, with two fixed
rules on them. Each text is tokenised once, by :func:`measure`.

Null or empty texts have no words and are rejected as too short. A document
whose language is null, or has no bands, is held against the band of all
documents. Repeated rows are judged each on their own. An empty
table gives no bands and no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import Memo, quoted, saved, utf8
from tempora.sources.store import new_run_root

FIGURES = ("chars_per_token", "byte_share", "token_entropy")
COUNTS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Least robust standard deviation taken for each figure, in its own unit.
LEAST_SPREAD = {"chars_per_token": 0.03, "byte_share": 0.02, "token_entropy": 0.1}
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
#: Shorter documents are too short to judge, and to learn bands from.
MIN_WORDS = 50


class Fertility:
    """The three figures of a text under one SentencePiece vocabulary with byte fallback."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.words = Memo(lambda word: tuple(self.model.encode(word.decode("utf-8", "replace"))))

    def figures(self, words: list[bytes], n_chars: int) -> tuple[float, float, float]:
        ids = np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), np.int32)
        if not len(ids):
            return 0.0, 0.0, 0.0
        kinds, counts = np.unique(ids, return_counts=True)
        shares = counts / len(ids)
        byte_share = float(shares[self.is_byte[kinds]].sum())
        return n_chars / len(ids), byte_share, float(-(shares * np.log2(shares)).sum())


@lru_cache(maxsize=2)
def fertility(path: str) -> Fertility:
    """One meter per worker and vocabulary."""
    return Fertility(path)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found twice or more, the first place included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) ** 3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[place] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(twice)] |= twice
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _word_chars(text: bytes) -> int:
    return len(text.translate(None, WHITE_SPACE).decode("utf-8", "replace"))


def measured_text(vocabulary: str, text: Column) -> Column:
    """A struct of what the rules need of UTF-8 ``text``: its number of words, the three figures and plain counts."""
    fields = ["n_words", *FIGURES, *COUNTS]

    @F.pandas_udf(", ".join(f"{f} {'double' if f in FIGURES else 'bigint'}" for f in fields))
    def measure(texts: pd.Series) -> pd.DataFrame:
        meter, rows = fertility(vocabulary), []
        for t in texts:
            words, n_chars = t.split(), _word_chars(t)
            symbols = len(t) - len(t.translate(None, SYMBOLS))
            rows.append((len(words), *meter.figures(words, n_chars), n_chars, symbols, repeated_lines(t), repeated_words(words)))
        return pd.DataFrame(rows, columns=fields)

    return measure.asNondeterministic()(text)


def measure(docs: DataFrame, vocabulary: str, keep: Sequence[str] | None = None, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Every text measured once, for :func:`learn_bands` and :func:`judge`.

    Rows hold the struct ``document`` with the columns ``keep`` (all of them by
    default), the language, a hash of the text, ``figures`` and ``counts``.
    """
    text = utf8(text_column)
    read = docs.select(
        F.struct("*" if keep is None else [quoted(c) for c in keep]).alias("document"),
        quoted(language_column).cast("string").alias("language"),
        F.xxhash64(text).alias("text_hash"),
        measured_text(vocabulary, text).alias("m"),
    )
    part = lambda names: F.struct(*(f"m.{n}" for n in names))
    return saved(read.select("document", "language", "text_hash", part(["n_words", *FIGURES]).alias("figures"), part(COUNTS).alias("counts")))


def learn_bands(measured: DataFrame, width: float = 5.0) -> DataFrame:
    """Bounds of each figure per language, from all distinct texts of at least 50 words.

    Columns: language, and low_<figure> and high_<figure> for each figure. The
    row with a null language holds the bounds over all documents.
    """
    own_and_all = F.explode(F.array_distinct(F.array("language", F.lit(None)))).alias("language")
    quartiles = [F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FIGURES]
    long_enough = measured.where(F.col("figures.n_words") >= MIN_WORDS)
    found = long_enough.select(own_and_all, "text_hash", *(f"figures.{f}" for f in FIGURES)).distinct().groupBy("language").agg(*quartiles)
    bounds = []
    for figure in FIGURES:
        low, middle, high = (F.get(figure, F.lit(k)) for k in range(3))
        spread = F.greatest((high - low) / 1.349, F.lit(LEAST_SPREAD[figure]))  # 1.349: quartile distance of a normal distribution
        bounds += [(middle - width * spread).alias(f"low_{figure}"), (middle + width * spread).alias(f"high_{figure}")]
    # Written as a table, so that Spark knows its size and sends few bands to every task.
    path = new_run_root(measured.sparkSession, "bands")
    found.select("language", *bounds).write.parquet(path)
    return measured.sparkSession.read.parquet(path)


def judge(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Every measured row's ``document``, ``figures``, ``counts``, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of them in repeated
    windows. ``kept``: not so, and every figure within the language's band.
    """
    overall = bands.where("language is null").first()
    own = bands.where("language is not null").withColumnRenamed("language", "band")
    joined = measured.join(own, F.col("language") == F.col("band"), "left")
    words = F.col("figures.n_words")
    failed = (words < MIN_WORDS) | (F.col("counts.n_repeat_words") * 100 > words * 50)
    inside = F.lit(True)
    for figure in FIGURES:
        low, high = (F.coalesce(name, F.lit(overall and overall[name])) for name in (f"low_{figure}", f"high_{figure}"))
        inside &= F.coalesce(F.col(f"figures.{figure}").between(low, high), F.lit(True))
    return joined.select("document", "figures", "counts", failed.alias("base_failed"), (~failed & inside).alias("kept"))


def judge_by_own_bands(docs: DataFrame, vocabulary: str, keep: Sequence[str] | None = None, **columns: str) -> DataFrame:
    """``docs`` judged by the bands learnt from them; see :func:`measure` and :func:`judge`."""
    measured = measure(docs, vocabulary, keep, **columns)
    return judge(measured, learn_bands(measured))
