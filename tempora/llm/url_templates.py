"""URL filters from per-host trees of path templates.

URLs with a known verdict label the tree. Per host, path segments are first
shaped (numbers, hexadecimal ids), then generalised level by level: a branch
becomes a wildcard when its statistics do not differ from those of its siblings,
or when it has too few pages to tell. Branches without labelled pages never share
a wildcard with labelled ones, whose verdicts say nothing about them. What
remains of a path is its template. A template is rejected when its smoothed share of blocked pages
among the labelled ones is high; without labels it stays allowed.

The tree is built from counts per distinct shape, never from single pages, so a
host with a third of all pages costs no more than its shapes. URLs that are null
or have no ``://`` have an empty host and path and are allowed. Repeated rows
are judged each on their own. An empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import quoted, saved

WILDCARD = "*"


class Rule(NamedTuple):
    """A fixed verdict (``allow`` or ``block``) for a host, its subdomains, and paths that start alike."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name (host and path) and verdict of the longest rule that fits; null when none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def shape(segment: Column) -> Column:
    """A path segment with numbers and hexadecimal ids replaced by what they are."""
    numbered = F.regexp_replace(segment, "[0-9]+", "<n>")
    return F.when(segment.rlike("^(?=.*[0-9])[0-9a-fA-F-]{12,}$"), "<id>").otherwise(numbered)


def _differs(part: Column, part_of: Column, rest: Column, rest_of: Column) -> Column:
    """Two-sided test, at about 5 %, that two shares are not the same. Without rows on a side they count as different."""
    pooled = (part + rest) / (part_of + rest_of)
    error = F.sqrt(pooled * (1 - pooled) * (1 / part_of + 1 / rest_of))
    gap = F.abs(part / part_of - rest / rest_of)
    return F.when((part_of == 0) | (rest_of == 0), True).otherwise(gap > 1.96 * error)


def learn_templates(labelled: DataFrame, least_pages: int = 20, strength: float = 4.0) -> DataFrame:
    """The template and smoothed purity of every shape of path: (host, shapes, template, purity).

    ``labelled`` has columns host, shapes (an array, one shape for each segment)
    and verdict (``block``, ``allow`` or null). ``purity`` is the share of
    blocked pages among the template's labelled ones, drawn towards the overall
    share (a half at most) by ``strength`` pages; null without labelled ones.

    The tree grows by one level a round, for as long as a branch has
    ``least_pages`` pages and more than one shape.
    """
    counts = labelled.groupBy("host", "shapes").agg(
        F.count("*").cast("double").alias("n"),
        F.count("verdict").cast("double").alias("known"),
        F.count_if(F.col("verdict") == "block").cast("double").alias("bad"),
    )
    growing = counts = saved(counts.withColumn("template", F.array().cast("array<string>")))
    figures, finished, level = ["n", "known", "bad", "going_on", "kinds"], [], 0
    while not growing.isEmpty():
        rows = growing.select(
            "*",
            F.coalesce(F.get("shapes", F.lit(level)), F.lit("")).alias("branch"),
            F.when(F.size("shapes") > level + 1, F.col("n")).otherwise(0.0).alias("going_on"),
            F.lit(1).alias("kinds"),
        )
        branches = rows.groupBy("host", "template", "branch").agg(*(F.sum(f).alias(f"own_{f}") for f in figures))
        totals = branches.groupBy("host", "template").agg(*(F.sum(f"own_{f}").alias(f"all_{f}") for f in figures))
        own = {f: F.col(f"own_{f}") for f in figures}
        other = {f: F.col(f"all_{f}") - own[f] for f in figures}
        same_depth = ~_differs(own["going_on"], own["n"], other["going_on"], other["n"])
        same_verdicts = ~_differs(own["bad"], own["known"], other["bad"], other["known"])
        few = own["n"] < least_pages
        alike = F.when(F.col("all_known") == 0, few | same_depth).otherwise(
            (own["known"] > 0) & (few | (same_depth & same_verdicts))
        )
        chosen = branches.join(totals, ["host", "template"]).select(
            "host", "template", "branch", "all_n", "all_known", "all_kinds", F.when(alike, WILDCARD).otherwise(F.col("branch")).alias("segment")
        )
        ended = F.col("branch") == ""
        too_few = F.col("all_n") < least_pages
        rest = F.slice("shapes", level + 1, F.greatest(F.size("shapes") - level, F.lit(0)))
        general = too_few & (F.col("all_kinds") > 1) & ((F.col("all_known") == 0) | (F.col("known") > 0))
        added = (
            F.when(ended, F.array().cast("array<string>"))
            .when(general, F.array(F.lit(WILDCARD)))
            .when(too_few | (F.col("all_kinds") == 1), rest)
            .otherwise(F.array("segment"))
        )
        grown = saved(
            rows.join(chosen, ["host", "template", "branch"]).select(
                *(c for c in counts.columns if c != "template"),
                F.concat("template", added).alias("template"),
                (ended | too_few | (F.col("all_kinds") == 1)).alias("finished"),
            )
        )
        finished.append(grown.where("finished").drop("finished"))
        growing = grown.where("not finished").drop("finished")
        level += 1
    tree = reduce(DataFrame.unionByName, finished) if finished else counts
    overall = counts.agg((F.sum("bad") / F.sum("known")).alias("share")).first()["share"] or 0.0
    smoothed = (F.sum("bad") + strength * min(overall, 0.5)) / (F.sum("known") + strength)
    purity = tree.groupBy("host", "template").agg(F.when(F.sum("known") > 0, smoothed).alias("purity"))
    return tree.join(purity, ["host", "template"]).select("host", "shapes", F.concat_ws("/", "template").alias("template"), "purity")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    reject_from: float = 0.9,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Each page's id, host, path, the fixed ``rule`` that fits, the ``template`` and ``verdict``.

    The verdict is the rule's where one fits, else ``block`` for templates whose
    purity is at least ``reject_from``, else ``allow``.
    """
    host, path = host_and_path(quoted(url_column).cast("string"))
    parsed = pages.select(quoted(id_column), host.alias("host"), path.alias("path"))
    rule, fixed = fitting_rule(F.col("host"), F.col("path"), rules)
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    judged = parsed.select("*", rule.alias("rule"), fixed.alias("verdict"), F.transform(segments, shape).alias("shapes"))
    known = learn_templates(judged.select("host", "shapes", "verdict"))
    learned = F.when(F.col("purity") >= reject_from, "block").otherwise("allow")
    return judged.join(known, ["host", "shapes"], "left").select(
        quoted(id_column), "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "purity"
    )
