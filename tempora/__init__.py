"""tempora: Type 2 slowly changing dimensions on Spark.

Keeps the history of dimension tables: given a batch of incoming rows and the
existing history, it picks one row per business key, detects changes with
NULL-safe comparisons, closes superseded versions and opens new ones. Every
operator is a DataFrame transformation; the jobs in :mod:`tempora.plans` write
each new history to a new location and publish it in one step.
"""

from tempora.plans.merge import MergeResult, create_dimension, scd2_merge
from tempora.spec import MergeSpec, SpecError

__all__ = ["MergeResult", "MergeSpec", "SpecError", "create_dimension", "scd2_merge"]
