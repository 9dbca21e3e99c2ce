"""Secret scans: fixed patterns and character Markov models.

Fixed patterns find assignments to password-like names, access key ids and long
hexadecimal strings. Other long tokens are scored by two models of which
character follows which, one trained on random strings and one on ordinary
identifiers; the sum of log-likelihood ratios tells a random key from a long
name. Everything runs on built-in Spark functions.

Null and empty texts hold no secrets. Repeated rows are scanned each on their
own. An empty table gives no rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import quoted, whole_text


class Pattern(NamedTuple):
    """Matches of ``regex`` count when ``group`` has at least ``least`` characters."""

    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    Pattern("hex", "[0-9a-f]{32,}", 0, 32),
)
#: Tokens long enough to be judged by the models.
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
MODEL_KIND = "random"
#: Stands for a hidden character; Unicode keeps it out of texts.
HIDDEN = "\uffff"
#: Printable ASCII, numbered from the space.
FIRST, SYMBOLS = 32, 96
#: Pairs are drawn towards the frequency of their second character with the weight of so many counts.
DRAWN = 20


def _codes(text: Column) -> Column:
    return F.transform(F.split(text, ""), lambda c: F.ascii(c) - FIRST)


def _steps(text: Column, combine) -> Column:
    """``combine`` on the codes of each two neighbouring characters."""
    codes = _codes(text)
    n = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(2), n), combine)


def labelled_samples(docs: DataFrame, documents: int = 2000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Strings with a label: ``is_random`` for digests, not for names built from the documents' words.

    At most ``documents`` document ids take part, those with the least hash. Their words are joined by a sign that names use; parts with a
    fixed pattern's secret are left out.
    """
    hashed = docs.select(F.xxhash64(quoted(id_column)).alias("key"), whole_text(text_column).alias("text"))
    # Only keys meet in one task; the texts stay where they are.
    last = hashed.select("key").distinct().orderBy("key").limit(documents).agg(F.max("key")).first()[0]
    chosen = hashed.where(F.col("key") <= F.lit(last))
    sign = F.element_at(F.array(*map(F.lit, "_-/ ")), F.pmod("key", F.lit(4)).cast("int") + 1)
    names = F.filter(
        F.regexp_extract_all(F.regexp_replace("text", F.lit(" "), sign), F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0)),
        lambda name: ~name.rlike("[0-9a-f]{20}|[A-Z0-9]{16}"),
    )
    digest = F.sha2(F.col("key").cast("string"), 256)
    random = F.array(F.base64(F.unhex(digest)), digest, F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))
    return chosen.select(F.explode(names).alias("text"), F.lit(False).alias("is_random")).union(
        chosen.select(F.explode(random).alias("text"), F.lit(True).alias("is_random"))
    )


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random over ordinary) of each character after each other.

    ``samples`` has columns text and is_random. Only counts of character pairs
    reach the driver; there are at most 2 x 96 x 96 of them.
    """
    pairs = samples.select("is_random", F.explode(_steps(F.col("text"), lambda a, b: a * SYMBOLS + b)).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}
    alone = {}
    for label in (False, True):  # how often each character comes second at all
        seconds = [sum(counts.get((label, a * SYMBOLS + b), 0) for a in range(SYMBOLS)) + 0.5 for b in range(SYMBOLS)]
        alone[label] = [n / sum(seconds) for n in seconds]
    ratios = []
    for before in range(SYMBOLS):
        row = range(before * SYMBOLS, (before + 1) * SYMBOLS)
        totals = {label: sum(counts.get((label, pair), 0) for pair in row) for label in (False, True)}
        for after, pair in enumerate(row):
            ordinary, random = (
                (counts.get((label, pair), 0) + DRAWN * alone[label][after]) / (totals[label] + DRAWN) for label in (False, True)
            )
            ratios.append(math.log(random / ordinary))
    return ratios


def log_ratio(text: Column, model: list[float]) -> Column:
    """How much likelier ``text`` (printable ASCII) is as a random string, as a natural logarithm."""
    ratios = F.split(F.lit(",".join(f"{r:.4f}" for r in model)), ",").cast("array<double>")
    return F.aggregate(_steps(text, lambda a, b: F.get(ratios, a * SYMBOLS + b)), F.lit(0.0), lambda x, y: x + y)


def _pattern_matches(text: Column, pattern: Pattern) -> Column:
    regex = F.lit(pattern.regex)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    group = F.regexp_extract_all(text, regex, F.lit(pattern.group)) if pattern.group else whole
    return F.zip_with(
        whole, group, lambda w, g: F.struct(w.alias("text"), (F.char_length(g) >= pattern.least).alias("kept"))
    )


def _token_matches(text: Column, model: list[float], least_ratio: float) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    return F.transform(tokens, lambda t: F.struct(t.alias("text"), (log_ratio(t, model) >= least_ratio).alias("kept")))


def _all_matches(text: Column, model: list[float], least_ratio: float) -> list[tuple[str, str, Column]]:
    """(kind, regex, matches) for each way to find secrets, in order of kind."""
    return [
        *((p.kind, p.regex, _pattern_matches(text, p)) for p in PATTERNS),
        (MODEL_KIND, TOKEN, _token_matches(text, model, least_ratio)),
    ]


def find_secrets(
    docs: DataFrame, model: list[float], least_ratio: float = 10.0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id and ``spans``: (start, order, kind, end) of every secret, by start.

    Places count characters from 0, ends exclusive. ``order`` numbers the kinds.
    """
    text = F.col("text")
    places = []
    for order, (kind, regex, matches) in enumerate(_all_matches(text, model, least_ratio)):
        gaps = F.transform(F.split(text, regex, -1), lambda gap: F.char_length(gap))
        found = F.zip_with(
            F.slice(gaps, F.lit(1), F.size(gaps) - 1),
            matches,
            lambda gap, m: F.struct(gap.alias("gap"), F.char_length(m["text"]).alias("length"), m["kept"].alias("kept")),
        )
        numbered = F.transform(
            found, lambda m, i: F.struct(F.lit(order).alias("order"), F.lit(kind).alias("kind"), i.alias("n"), m.alias("m"))
        )
        places.append(F.when(text.rlike(regex), numbered).otherwise(F.array().cast(
            "array<struct<order:int,kind:string,n:int,m:struct<gap:int,length:int,kept:boolean>>>"
        )))
    rows = docs.select(
        quoted(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), whole_text(text_column).alias("text")
    )
    matched = rows.select("id", "row", F.inline_outer(F.concat(*places))).repartition("row")
    so_far = "sum(m.gap + m.length) over (partition by row, order order by n rows unbounded preceding)"
    ended = matched.select("id", "row", "order", "kind", "m", F.expr(so_far).alias("end"))
    span = F.struct((F.col("end") - F.col("m.length")).alias("start"), "order", "kind", "end")
    return (
        ended.groupBy("row")
        .agg(F.first("id").alias(id_column), F.array_sort(F.collect_list(F.when(F.col("m.kept"), span))).alias("spans"))
        .drop("row")
    )


def _masked(text: Column, regex: str, matches: Column) -> Column:
    """``text`` with :data:`HIDDEN` in place of each character of a kept match, or null without a match."""
    kept = F.transform(matches, lambda m: F.when(m["kept"], F.repeat(F.lit(HIDDEN), F.char_length(m["text"]))).otherwise(m["text"]))
    parts = F.zip_with(F.split(text, regex, -1), kept, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    return F.when(text.rlike(regex), F.array_join(parts, ""))


def redact(text: Column, model: list[float], least_ratio: float = 10.0, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of all that :func:`find_secrets` finds.

    Every kind is looked for in the text as it was. Secrets that overlap or touch
    share one mark.
    """
    masks = F.filter(F.array(*(_masked(text, regex, found) for _, regex, found in _all_matches(text, model, least_ratio))), lambda m: m != text)
    characters = lambda t: F.regexp_extract_all(t, F.lit("(?s)."), F.lit(0))
    # Few texts hold secrets of several kinds; only theirs are compared character by character.
    both = lambda a, b: F.array_join(F.zip_with(characters(a), characters(b), lambda x, y: F.when(x == HIDDEN, x).otherwise(y)), "")
    hidden = F.aggregate(masks, text, lambda so_far, m: F.when(so_far == text, m).otherwise(both(so_far, m)))
    return F.when(F.size(masks) > 0, F.regexp_replace(hidden, F.lit(HIDDEN + "+"), F.lit(mark))).otherwise(text)
