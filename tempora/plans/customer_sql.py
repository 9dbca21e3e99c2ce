"""Expected-result SQL for the customer jobs, as written for DuckDB.

Each constant restates what one job in :mod:`tempora.plans.customer` returns,
over the tables registered as views under their own names, with the job's
default parameters (the first customer batch of the load log, the first full
snapshot). The tests run both and compare them as bags of rows.
"""

# The default batch of the single-batch jobs: the first customer batch.
_FIRST_BATCH = "(SELECT min(batch_id) FROM load_batches WHERE feed_name = 'customer')"
_FIRST_FULL_BATCH = "(SELECT min(batch_id) FROM load_batches WHERE feed_name = 'customer' AND batch_kind = 'full')"

_ATTRS = ("customer_name", "address", "city", "state", "zip_code", "email")

_WINNER_ORDER = ", ".join(["last_updated_at DESC NULLS LAST"] + [f"{a} DESC NULLS LAST" for a in _ATTRS])
_UNORDERED_ORDER = ", ".join(f"{a} DESC NULLS LAST" for a in _ATTRS)


def _null_safe_changed(attrs=_ATTRS) -> str:
    return " OR ".join(f"w.{a} IS DISTINCT FROM c.{a}" for a in attrs)


def _legacy_changed(attrs=_ATTRS) -> str:
    return " OR ".join(
        f"((w.{a} IS NULL AND c.{a} IS NULL) OR (w.{a} IS NOT NULL AND c.{a} IS NOT NULL AND w.{a} <> c.{a}))"
        for a in attrs
    )


def _winners(batch: str, order: str = _WINNER_ORDER) -> str:
    return f"""
    SELECT * FROM customer_feed
    WHERE batch_id = {batch} AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {order}) = 1"""


def _change_set(batch: str, changed: str, order: str = _WINNER_ORDER) -> str:
    return f"""
    WITH w AS ({_winners(batch, order)}),
    cls AS (
      SELECT w.customer_id,
             CASE WHEN count(c.customer_id) = 0 THEN 'NEW'
                  WHEN bool_or({changed}) THEN 'CHANGED'
                  ELSE 'NO_CHANGE' END AS action
      FROM w LEFT JOIN customer_dim c ON w.customer_id = c.customer_id AND c.is_current
      GROUP BY w.customer_id)
    SELECT w.*, cls.action FROM w JOIN cls USING (customer_id)"""


def _merge(batch: str, changed: str, order: str = _WINNER_ORDER, expire_missing: bool = False) -> str:
    cols = "customer_id, " + ", ".join(_ATTRS)
    missing = (
        f"OR (d.is_current AND d.customer_id NOT IN "
        f"(SELECT customer_id FROM customer_feed WHERE batch_id = {batch} AND customer_id IS NOT NULL))"
        if expire_missing
        else ""
    )
    return f"""
    WITH cs AS ({_change_set(batch, changed, order)}),
    b AS (SELECT effective_at AS at FROM load_batches WHERE batch_id = {batch}),
    d AS (
      SELECT d.*, (d.is_current AND cs.action = 'CHANGED') {missing} AS closing
      FROM customer_dim d LEFT JOIN cs USING (customer_id))
    SELECT {", ".join("d." + c for c in cols.split(", "))}, d.valid_from,
           CASE WHEN d.closing THEN b.at ELSE d.valid_to END AS valid_to,
           CASE WHEN d.closing THEN FALSE ELSE d.is_current END AS is_current
    FROM d, b
    UNION ALL
    SELECT {cols}, b.at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current
    FROM cs, b WHERE cs.action IN ('NEW', 'CHANGED')"""


#: The next customer history after the first batch (NULL-safe change test).
CUSTOMER_HISTORY_MERGE_SQL = _merge(_FIRST_BATCH, _null_safe_changed())

#: The same merge under the literal NULL predicate.
CUSTOMER_HISTORY_MERGE_LEGACY_NULLS_SQL = _merge(_FIRST_BATCH, _legacy_changed())

#: The same merge with winners picked by attribute values alone.
CUSTOMER_HISTORY_MERGE_UNORDERED_SQL = _merge(_FIRST_BATCH, _null_safe_changed(), _UNORDERED_ORDER)

#: The same merge tracking the five name and address fields only.
CUSTOMER_HISTORY_MERGE_PARTIAL_TRACKING_SQL = _merge(_FIRST_BATCH, _null_safe_changed(_ATTRS[:5]))

#: The first full snapshot merged, closing current keys absent from it.
CUSTOMER_FULL_SNAPSHOT_MERGE_SQL = _merge(_FIRST_FULL_BATCH, _null_safe_changed(), expire_missing=True)

#: The winning feed row per key in the first batch.
CUSTOMER_LATEST_PER_KEY_SQL = _winners(_FIRST_BATCH)

#: The change set of the first batch.
CUSTOMER_CHANGE_SET_SQL = _change_set(_FIRST_BATCH, _null_safe_changed())

#: The change set of the first batch under the literal NULL predicate.
CUSTOMER_CHANGE_SET_LEGACY_SQL = _change_set(_FIRST_BATCH, _legacy_changed())

#: Versions the first batch opens.
CUSTOMER_VERSIONS_TO_OPEN_SQL = f"""
    WITH cs AS ({_change_set(_FIRST_BATCH, _null_safe_changed())})
    SELECT customer_id, {", ".join(_ATTRS)},
           (SELECT effective_at FROM load_batches WHERE batch_id = {_FIRST_BATCH}) AS valid_from,
           CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current
    FROM cs WHERE action IN ('NEW', 'CHANGED')"""

#: Current rows the first batch closes.
CUSTOMER_VERSIONS_TO_CLOSE_SQL = f"""
    WITH cs AS ({_change_set(_FIRST_BATCH, _null_safe_changed())})
    SELECT d.customer_id, {", ".join("d." + a for a in _ATTRS)}, d.valid_from,
           (SELECT effective_at FROM load_batches WHERE batch_id = {_FIRST_BATCH}) AS valid_to,
           FALSE AS is_current
    FROM customer_dim d JOIN cs ON d.customer_id = cs.customer_id
    WHERE d.is_current AND cs.action = 'CHANGED'"""

#: Soft delete alone for the first full snapshot.
CUSTOMER_EXPIRE_MISSING_SQL = f"""
    WITH keys AS (SELECT DISTINCT customer_id FROM customer_feed
                  WHERE batch_id = {_FIRST_FULL_BATCH} AND customer_id IS NOT NULL),
    b AS (SELECT effective_at AS at FROM load_batches WHERE batch_id = {_FIRST_FULL_BATCH})
    SELECT d.customer_id, {", ".join("d." + a for a in _ATTRS)}, d.valid_from,
           CASE WHEN d.is_current AND k.customer_id IS NULL THEN b.at ELSE d.valid_to END AS valid_to,
           CASE WHEN d.is_current AND k.customer_id IS NULL THEN FALSE ELSE d.is_current END AS is_current
    FROM customer_dim d LEFT JOIN keys k ON d.customer_id = k.customer_id, b"""

#: Rows of the history whose flag is TRUE.
CUSTOMER_CURRENT_ROWS_SQL = "SELECT * FROM customer_dim WHERE is_current"

#: Each winner of the first batch with the current rows of its key.
CUSTOMER_JOIN_CURRENT_SQL = f"""
    WITH w AS ({_winners(_FIRST_BATCH)})
    SELECT w.customer_id, {", ".join("w." + a for a in _ATTRS)}, c.valid_from AS dim_valid_from,
           {", ".join(f"c.{a} AS dim_{a}" for a in _ATTRS)}
    FROM w LEFT JOIN customer_dim c ON w.customer_id = c.customer_id AND c.is_current"""


def _flags(pred) -> str:
    parts = [f"{pred(a)} AS {a}_changed" for a in _ATTRS]
    anyc = " OR ".join(pred(a) for a in _ATTRS)
    return f"""
    WITH w AS ({_winners(_FIRST_BATCH)})
    SELECT w.customer_id, c.valid_from AS dim_valid_from, {", ".join(parts)}, ({anyc}) AS any_changed
    FROM w JOIN customer_dim c ON w.customer_id = c.customer_id AND c.is_current"""


#: Per matched pair of the first batch, NULL-safe change flags.
CUSTOMER_CHANGE_FLAGS_SQL = _flags(lambda a: f"(w.{a} IS DISTINCT FROM c.{a})")

#: Per matched pair of the first batch, change flags under the literal predicate.
CUSTOMER_CHANGE_FLAGS_LEGACY_SQL = _flags(
    lambda a: f"((w.{a} IS NULL AND c.{a} IS NULL) OR (w.{a} IS NOT NULL AND c.{a} IS NOT NULL AND w.{a} <> c.{a}))"
)

#: Feed rows of the first batch, as stored.
READ_CUSTOMER_FEED_BATCH_SQL = f"SELECT * FROM customer_feed WHERE batch_id = {_FIRST_BATCH}"

#: The staging content after loading the first batch.
STAGE_CUSTOMER_BATCH_SQL = f"""
    SELECT customer_id, {", ".join(_ATTRS)}, last_updated_at FROM customer_feed
    WHERE batch_id = {_FIRST_BATCH} AND customer_id IS NOT NULL"""

#: The first batch shaped to the history's payload.
CUSTOMER_FEED_CONFORMED_SQL = f"""
    SELECT customer_id, {", ".join(_ATTRS)} FROM customer_feed WHERE batch_id = {_FIRST_BATCH}"""

#: Current rows that start at or after the first batch's effective time.
CUSTOMER_MERGE_TIME_CHECK_SQL = f"""
    SELECT d.customer_id, d.valid_from, b.effective_at AS at
    FROM customer_dim d, (SELECT effective_at FROM load_batches WHERE batch_id = {_FIRST_BATCH}) b
    WHERE d.is_current AND d.valid_from >= b.effective_at"""

#: The history as published: the table itself.
PUBLISH_CUSTOMER_DIMENSION_SQL = "SELECT * FROM customer_dim"


def _replay(base: str) -> str:
    """The history after every customer batch, applied to ``base``."""
    return _replay_ctes(base) + _REPLAY_RESULT


_REPLAY_RESULT = """
    SELECT d.customer_id, {d_attrs}, d.valid_from,
           CASE WHEN d.is_current AND fc.t IS NOT NULL THEN fc.t ELSE d.valid_to END AS valid_to,
           CASE WHEN d.is_current AND fc.t IS NOT NULL THEN FALSE ELSE d.is_current END AS is_current
    FROM base d LEFT JOIN first_close fc USING (customer_id)
    UNION ALL
    SELECT customer_id, {attrs}, t AS valid_from, close_t AS valid_to, close_t IS NULL AS is_current FROM opened""".format(
    d_attrs=", ".join("d." + x for x in _ATTRS), attrs=", ".join(_ATTRS)
)


def _replay_ctes(base: str) -> str:
    """Every customer batch applied in order to ``base``, stated without a loop.

    Per key, the events are its presence in a batch (with the batch's winner)
    and its absence from a full snapshot. An event's state before it is the
    base's current rows for the key's first event, else the previous event: a
    presence leaves the winner current, an absence leaves nothing current.
    Base current rows close at the key's first closing event; every opened
    version closes at the next closing event after it.
    """
    lag = ", ".join(f"lag({x}) OVER k AS p_{x}" for x in _ATTRS)
    diff_prev = " OR ".join(f"p_{x} IS DISTINCT FROM {x}" for x in _ATTRS)
    diff_c0 = " OR ".join(f"c0.{x} IS DISTINCT FROM e.{x}" for x in _ATTRS)
    return f"""
    WITH base AS ({base}),
    lb AS (SELECT batch_id, batch_kind, effective_at FROM load_batches WHERE feed_name = 'customer'),
    w AS (SELECT f.* FROM customer_feed f JOIN lb USING (batch_id) WHERE f.customer_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY f.batch_id, f.customer_id ORDER BY {_WINNER_ORDER}) = 1),
    keys AS (SELECT customer_id FROM base UNION SELECT customer_id FROM w),
    ev AS (
      SELECT w.customer_id, w.batch_id, lb.effective_at AS t, TRUE AS present, {", ".join("w." + x for x in _ATTRS)}
      FROM w JOIN lb USING (batch_id)
      UNION ALL
      SELECT k.customer_id, lb.batch_id, lb.effective_at, FALSE, {", ".join("NULL" for _ in _ATTRS)}
      FROM keys k, lb
      WHERE lb.batch_kind = 'full'
        AND NOT EXISTS (SELECT 1 FROM w WHERE w.batch_id = lb.batch_id AND w.customer_id = k.customer_id)),
    c0 AS (SELECT * FROM base WHERE is_current),
    c0k AS (SELECT customer_id, count(*) AS n FROM c0 GROUP BY customer_id),
    e AS (SELECT ev.*, row_number() OVER k AS i, lag(present) OVER k AS prev_present, {lag}
          FROM ev WINDOW k AS (PARTITION BY customer_id ORDER BY batch_id)),
    cls AS (
      SELECT e.*,
             CASE WHEN i = 1 THEN coalesce(c0k.n, 0) > 0 ELSE prev_present END AS has_prev,
             CASE WHEN i = 1 THEN EXISTS (SELECT 1 FROM c0 WHERE c0.customer_id = e.customer_id AND ({diff_c0}))
                  ELSE ({diff_prev}) END AS differs
      FROM e LEFT JOIN c0k USING (customer_id)),
    act AS (
      SELECT *, present AND NOT has_prev AS is_new,
             present AND has_prev AND differs AS is_changed,
             (present AND has_prev AND differs) OR (NOT present AND has_prev) AS closes
      FROM cls),
    opened AS (
      SELECT x.*, (SELECT min(y.t) FROM act y WHERE y.customer_id = x.customer_id
                   AND y.batch_id > x.batch_id AND y.closes) AS close_t
      FROM act x WHERE x.is_new OR x.is_changed),
    first_close AS (SELECT customer_id, min(t) AS t FROM act WHERE closes GROUP BY customer_id)"""


#: The customer history after every customer batch, applied to customer_dim.
CUSTOMER_HISTORY_REPLAY_SQL = _replay("SELECT * FROM customer_dim")

#: The customer history built from nothing by every customer batch.
CUSTOMER_HISTORY_INITIAL_BUILD_SQL = _replay("SELECT * FROM customer_dim WHERE FALSE")

#: A replay resumed after any completed batch ends where the full replay ends.
CUSTOMER_HISTORY_RESUME_SQL = CUSTOMER_HISTORY_REPLAY_SQL

#: Customers with no current version after the replay.
CUSTOMER_DEPARTED_KEYS_SQL = f"""
    WITH r AS ({CUSTOMER_HISTORY_REPLAY_SQL}),
    g AS (SELECT customer_id, max(valid_to) AS last_valid_to, max(valid_from) AS last_from
          FROM r GROUP BY customer_id HAVING NOT bool_or(coalesce(is_current, FALSE)))
    SELECT g.customer_id, g.last_valid_to, g.last_from,
           g.last_valid_to IN (SELECT effective_at FROM load_batches WHERE feed_name = 'customer')
             IS TRUE AS closed_by_replay
    FROM g"""

#: The backfill computes the replay's history in one pass.
CUSTOMER_HISTORY_BACKFILL_SQL = CUSTOMER_HISTORY_REPLAY_SQL

#: Per customer batch of the replay: keys per action, rows closed as missing,
#: and current rows afterwards.
CUSTOMER_REPLAY_ACTION_COUNTS_SQL = _replay_ctes("SELECT * FROM customer_dim") + """,
    closed_rows AS (
      SELECT batch_id, CASE WHEN i = 1 THEN coalesce(c0k.n, 0) ELSE 1 END AS n
      FROM act LEFT JOIN c0k USING (customer_id) WHERE NOT present AND has_prev),
    per_batch AS (
      SELECT batch_id, count(*) FILTER (WHERE is_new) AS new_keys,
             count(*) FILTER (WHERE is_changed) AS changed_keys,
             count(*) FILTER (WHERE present AND has_prev AND NOT differs) AS unchanged_keys
      FROM act GROUP BY batch_id),
    hist AS (""" + _REPLAY_RESULT + """)
    SELECT lb.batch_id, lb.batch_kind, lb.effective_at,
           coalesce(p.new_keys, 0) AS new_keys, coalesce(p.changed_keys, 0) AS changed_keys,
           coalesce(p.unchanged_keys, 0) AS unchanged_keys,
           coalesce((SELECT sum(n) FROM closed_rows c WHERE c.batch_id = lb.batch_id), 0) AS closed_missing,
           (SELECT count(*) FROM hist h WHERE h.valid_from <= lb.effective_at
              AND (h.valid_to IS NULL OR h.valid_to > lb.effective_at)
              AND (h.is_current OR h.valid_to IS NOT NULL)) AS current_after
    FROM lb LEFT JOIN per_batch p USING (batch_id)"""

#: Rows only after (added) or only before (removed) the first batch's merge, as bags.
CUSTOMER_DIM_DIFF_SQL = f"""
    WITH after AS ({CUSTOMER_HISTORY_MERGE_SQL})
    SELECT 'added' AS side, * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM customer_dim)
    UNION ALL
    SELECT 'removed' AS side, * FROM (SELECT * FROM customer_dim EXCEPT ALL SELECT * FROM after)"""

#: The report of the first batch's merge.
CUSTOMER_MERGE_REPORT_SQL = f"""
    WITH cs AS ({_change_set(_FIRST_BATCH, _null_safe_changed())}),
    a AS (SELECT count(*) FILTER (WHERE action = 'NEW') AS new_keys,
                 count(*) FILTER (WHERE action = 'CHANGED') AS changed_keys,
                 count(*) FILTER (WHERE action = 'NO_CHANGE') AS unchanged_keys FROM cs),
    f AS (SELECT count(*) AS source_rows, count(*) FILTER (WHERE customer_id IS NULL) AS rejected_rows
          FROM customer_feed WHERE batch_id = {_FIRST_BATCH}),
    d AS (SELECT count(*) AS rows_before FROM customer_dim)
    SELECT CAST({_FIRST_BATCH} AS BIGINT) AS batch_id, 'SUCCESS' AS status, f.source_rows, f.rejected_rows,
           a.new_keys, a.changed_keys, a.unchanged_keys, CAST(0 AS BIGINT) AS closed_missing, d.rows_before,
           d.rows_before + a.new_keys + a.changed_keys AS rows_after
    FROM a, f, d"""
