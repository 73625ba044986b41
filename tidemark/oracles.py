"""Reference SQL for the jobs in :mod:`tidemark.runs`, written for DuckDB over
the same tables registered as views under their names (``base_versions``,
``incr_batch``, ``incr_batch2``, ``source_state``).

Each constant states, as plainly as SQL allows, the rows a job must return;
the test suite runs the job on Spark and the SQL on DuckDB and compares the
results as multisets.  Jobs whose result is not fixed (timings, estimates,
recommendations) have no SQL.
"""

from __future__ import annotations

OPEN = "DATE '5999-12-31'"

REPLICA_COLUMNS = (
    "id, acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on, tags, contact, "
    "remark, updated_at, eff_from_dt, eff_to_dt, eff_from_month, eff_to_month"
)

VALID = (
    "id IS NOT NULL AND eff_from_dt IS NOT NULL AND eff_to_dt IS NOT NULL "
    "AND NOT (eff_to_dt BETWEEN DATE '5999-12-01' AND DATE '5999-12-30')"
)


def _prepared(source: str, where: str = "TRUE") -> str:
    """Valid rows of an increment in the replica's columns."""
    return (
        "SELECT id, acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on, tags, "
        "contact, remark, updated_at, eff_from_dt, eff_to_dt, last_day(eff_from_dt) AS eff_from_month, "
        f"last_day(eff_to_dt) AS eff_to_month FROM {source} WHERE {VALID} AND ({where})"
    )


def _apply(prev: str, inc: str) -> str:
    """One merge step: ``prev`` less open rows closed by ``inc``, plus ``inc``."""
    return (
        f"SELECT * FROM {prev} t WHERE NOT (t.eff_to_month = {OPEN} AND EXISTS ("
        f"SELECT 1 FROM {inc} c WHERE c.eff_to_dt <> {OPEN} AND c.id = t.id AND c.eff_from_dt = t.eff_from_dt)) "
        f"UNION ALL SELECT * FROM {inc}"
    )


def _chain(steps: list[tuple[str, str]]) -> str:
    """CTEs ``inc1, m1, inc2, m2, ...`` applying each (table, filter) in turn
    to ``base_versions``; the last merged relation is ``m{n}``."""
    parts = []
    prev = "base_versions"
    for i, (src, where) in enumerate(steps, start=1):
        parts.append(f"inc{i} AS ({_prepared(src, where)})")
        parts.append(f"m{i} AS ({_apply(prev, f'inc{i}')})")
        prev = f"m{i}"
    return "WITH " + ",\n".join(parts)


FIRST = _chain([("incr_batch", "TRUE")])
BOTH = _chain([("incr_batch", "TRUE"), ("incr_batch2", "TRUE")])

BASE_REPLICA = "SELECT * FROM base_versions"

MERGED_FIRST_LOAD = FIRST + "\nSELECT * FROM m1"

MERGED_BOTH_LOADS = BOTH + "\nSELECT * FROM m2"

MERGED_LOAD_BY_LOAD_FIRST = _chain([("incr_batch", f"load_id = {n}") for n in (1, 2, 3, 4)]) + "\nSELECT * FROM m4"

MERGED_LOAD_BY_LOAD_BOTH = (
    _chain([("incr_batch", f"load_id = {n}") for n in (1, 2, 3, 4)] + [("incr_batch2", f"load_id = {n}") for n in (5, 6)])
    + "\nSELECT * FROM m6"
)

PREPARED_INCREMENT = (
    "SELECT id, acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on, tags, contact, "
    "remark, updated_at, eff_from_dt, eff_to_dt, last_day(eff_from_dt) AS eff_from_month, "
    "last_day(eff_to_dt) AS eff_to_month FROM incr_batch"
)

VALID_PREPARED_INCREMENT = _prepared("incr_batch")

APPENDED_INCREMENT = f"SELECT * FROM base_versions UNION ALL {_prepared('incr_batch')}"

INVALID_INCREMENT_ROWS = """
SELECT * FROM (
  SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                 WHEN eff_from_dt IS NULL THEN 'null_eff_from_dt'
                 WHEN eff_to_dt IS NULL THEN 'null_eff_to_dt'
                 WHEN eff_to_dt BETWEEN DATE '5999-12-01' AND DATE '5999-12-30' THEN 'sentinel_month_end'
            END AS reason
  FROM incr_batch) WHERE reason IS NOT NULL
"""

_CLOSING = f"closing AS (SELECT id, eff_from_dt, last_day(eff_from_dt) AS eff_from_month FROM incr_batch WHERE {VALID} AND eff_to_dt <> {OPEN})"

CLOSING_KEYS = f"WITH {_CLOSING} SELECT * FROM closing"

TOUCHED_MONTHS = f"WITH {_CLOSING} SELECT DISTINCT eff_from_month FROM closing ORDER BY eff_from_month"

OPEN_VERSIONS = f"SELECT * FROM base_versions WHERE eff_to_month = {OPEN}"

TOUCHED_OPEN_ROWS = (
    f"WITH {_CLOSING} SELECT * FROM base_versions WHERE eff_to_month = {OPEN} "
    "AND eff_from_month IN (SELECT eff_from_month FROM closing)"
)

_SURVIVORS = (
    f"survivors AS (SELECT * FROM base_versions t WHERE t.eff_to_month = {OPEN} "
    "AND t.eff_from_month IN (SELECT eff_from_month FROM closing) "
    "AND NOT EXISTS (SELECT 1 FROM closing c WHERE c.id = t.id AND c.eff_from_dt = t.eff_from_dt))"
)

SURVIVING_OPEN_ROWS = f"WITH {_CLOSING}, {_SURVIVORS} SELECT * FROM survivors"

UNION_OF_SURVIVORS_AND_INCREMENT = (
    f"WITH {_CLOSING}, {_SURVIVORS} SELECT * FROM survivors UNION ALL {_prepared('incr_batch')}"
)

EMPTIED_OPEN_PARTITIONS = f"""
WITH {_CLOSING}
SELECT eff_from_month FROM base_versions t WHERE eff_to_month = {OPEN}
GROUP BY eff_from_month
HAVING bool_and(EXISTS (SELECT 1 FROM closing c WHERE c.id = t.id AND c.eff_from_dt = t.eff_from_dt))
"""

DYNAMIC_OVERWRITE_WITH_SURVIVORS = f"""
WITH {_CLOSING}, {_SURVIVORS},
hit AS (SELECT DISTINCT eff_to_month, eff_from_month FROM survivors)
SELECT * FROM base_versions b
WHERE NOT EXISTS (SELECT 1 FROM hit h WHERE h.eff_to_month = b.eff_to_month AND h.eff_from_month = b.eff_from_month)
UNION ALL SELECT * FROM survivors
"""

REPLACED_TOUCHED_PARTITIONS = f"""
WITH {_CLOSING}, {_SURVIVORS}
SELECT * FROM base_versions b
WHERE NOT (b.eff_to_month = {OPEN} AND b.eff_from_month IN (SELECT eff_from_month FROM closing))
UNION ALL SELECT * FROM survivors
"""

NEW_ENTITY_ROWS = f"SELECT * FROM incr_batch i WHERE {VALID} AND NOT EXISTS (SELECT 1 FROM base_versions b WHERE b.id = i.id)"

ORPHAN_CLOSING_ROWS = f"""
SELECT i.*, EXISTS (SELECT 1 FROM base_versions b WHERE b.id = i.id) AS known_id
FROM incr_batch i
WHERE {VALID} AND i.eff_to_dt <> {OPEN}
  AND NOT EXISTS (SELECT 1 FROM base_versions b WHERE b.eff_to_dt = {OPEN} AND b.id = i.id AND b.eff_from_dt = i.eff_from_dt)
"""

DUPLICATE_INCREMENT_ROWS = "SELECT *, count(*) AS copies FROM incr_batch GROUP BY ALL HAVING count(*) > 1"

LATE_ROWS = f"""
SELECT id, load_id, loaded_at, eff_from_dt, eff_to_dt,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - eff_from_dt AS INTEGER) AS lag
FROM incr_batch WHERE {VALID} AND CAST(timezone('UTC', loaded_at) AS DATE) - eff_from_dt > 31
"""

_CLASSIFIED = f"""
inc AS (SELECT *, row_number() OVER () AS rid, ({VALID}) IS TRUE AS ok, eff_to_dt <> {OPEN} AS closed FROM incr_batch),
classified AS (
  SELECT i.*, CASE
    WHEN NOT i.ok THEN 'invalid'
    WHEN i.closed AND EXISTS (SELECT 1 FROM base_versions b WHERE b.eff_to_dt = {OPEN} AND b.id = i.id AND b.eff_from_dt = i.eff_from_dt) THEN 'closing'
    WHEN i.closed AND EXISTS (SELECT 1 FROM inc o WHERE o.ok AND o.rid <> i.rid AND o.id = i.id AND o.eff_to_dt + 1 = i.eff_from_dt) THEN 'interim'
    WHEN i.closed THEN 'orphan_closing'
    WHEN NOT EXISTS (SELECT 1 FROM base_versions b WHERE b.id = i.id) THEN 'new_entity'
    WHEN EXISTS (SELECT 1 FROM inc o WHERE o.ok AND o.closed AND o.id = i.id AND o.eff_to_dt + 1 = i.eff_from_dt) THEN 'successor'
    ELSE 'unpaired_open' END AS kind
  FROM inc i)
"""

CLASSIFIED_INCREMENT_ROWS = f"WITH {_CLASSIFIED} SELECT id, load_id, eff_from_dt, eff_to_dt, kind FROM classified"

INCREMENT_PROFILE = (
    f"WITH {_CLASSIFIED} SELECT load_id, kind, count(*) AS rows, count(DISTINCT id) AS distinct_ids "
    "FROM classified GROUP BY load_id, kind"
)

REPLICA_ROW_COUNTS = (
    FIRST + f"\nSELECT count(*) AS rows, count(*) FILTER (WHERE eff_to_month = {OPEN}) AS open_rows, "
    f"count(*) FILTER (WHERE eff_to_month <> {OPEN}) AS closed_rows FROM m1"
)

PARTITION_ROW_COUNTS = FIRST + "\nSELECT eff_to_month, eff_from_month, count(*) AS rows FROM m1 GROUP BY ALL"

RECONCILE_OPEN = FIRST + f"""
, e AS (SELECT (SELECT count(*) FROM base_versions WHERE eff_to_dt = {OPEN})
             + (SELECT count(DISTINCT id) FROM inc1 i WHERE NOT EXISTS (SELECT 1 FROM base_versions b WHERE b.id = i.id)) AS expected),
a AS (SELECT count(*) AS actual FROM m1 WHERE eff_to_month = {OPEN})
SELECT 'open' AS "check", expected, actual, expected = actual AS ok FROM e, a
"""

RECONCILE_CLOSED = FIRST + f"""
, e AS (SELECT (SELECT count(*) FROM base_versions WHERE eff_to_month <> {OPEN})
             + (SELECT count(*) FROM inc1 WHERE eff_to_dt <> {OPEN}) AS expected),
a AS (SELECT count(*) AS actual FROM m1 WHERE eff_to_month <> {OPEN})
SELECT 'closed' AS "check", expected, actual, expected = actual AS ok FROM e, a
"""

RECONCILE_COUNTS_LITERAL = FIRST + f"""
, n AS (SELECT count(*) AS n FROM base_versions),
o AS (SELECT n.n + (SELECT count(*) FROM incr_batch WHERE id > n.n) AS expected,
             (SELECT count(*) FROM m1 WHERE eff_to_month = {OPEN}) AS actual FROM n),
c AS (SELECT (SELECT count(*) FROM incr_batch WHERE eff_to_dt IS NOT NULL AND eff_to_dt <> {OPEN}) AS expected,
             (SELECT count(*) FROM m1 WHERE eff_to_month <> {OPEN}) AS actual)
SELECT 'open' AS "check", expected, actual, expected = actual AS ok FROM o
UNION ALL SELECT 'closed', expected, actual, expected = actual FROM c
"""

EMPTY_REPLICA_DIFF = (
    f"SELECT {REPLICA_COLUMNS}, CAST(0 AS BIGINT) AS expected_copies, CAST(0 AS BIGINT) AS actual_copies "
    "FROM base_versions WHERE FALSE"
)

EMPTY_PARTITION_DIFF = (
    "SELECT eff_to_month, eff_from_month, CAST(0 AS BIGINT) AS rows_a, CAST(0 AS BIGINT) AS rows_b, "
    "CAST(0 AS BIGINT) AS differing_rows FROM base_versions WHERE FALSE"
)

MULTIPLE_OPEN_VERSIONS = FIRST + f"""
SELECT id, count(*) AS open_rows, min(eff_from_dt) AS first_eff_from_dt, max(eff_from_dt) AS last_eff_from_dt
FROM m1 WHERE eff_to_month = {OPEN} GROUP BY id HAVING count(*) >= 2
"""

OVERLAPPING_VERSIONS = FIRST + """
, v AS (SELECT DISTINCT id, eff_from_dt, eff_to_dt FROM m1)
SELECT a.id, a.eff_from_dt AS from_a, a.eff_to_dt AS to_a, b.eff_from_dt AS from_b, b.eff_to_dt AS to_b
FROM v a JOIN v b ON a.id = b.id
WHERE (a.eff_from_dt < b.eff_from_dt OR (a.eff_from_dt = b.eff_from_dt AND a.eff_to_dt < b.eff_to_dt))
  AND b.eff_from_dt <= a.eff_to_dt
"""

VERSION_GAPS = FIRST + """
, v AS (SELECT DISTINCT id, eff_from_dt, eff_to_dt FROM m1),
n AS (SELECT v.id, v.eff_to_dt, (SELECT min(w.eff_from_dt) FROM v w WHERE w.id = v.id AND w.eff_from_dt > v.eff_from_dt) AS next_eff_from_dt FROM v)
SELECT DISTINCT id, eff_to_dt, next_eff_from_dt, CAST(next_eff_from_dt - eff_to_dt - 1 AS INTEGER) AS gap_days
FROM n WHERE next_eff_from_dt IS NOT NULL AND next_eff_from_dt - eff_to_dt > 1
"""

DUPLICATE_VERSIONS = FIRST + """
SELECT id, eff_from_dt, sum(n) AS copies, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM m1 GROUP BY ALL) GROUP BY id, eff_from_dt HAVING sum(n) >= 2
"""

MONTH_COLUMN_MISMATCH = """
SELECT * FROM base_versions
WHERE eff_from_month IS DISTINCT FROM last_day(eff_from_dt) OR eff_to_month IS DISTINCT FROM last_day(eff_to_dt)
"""

_SNAPSHOT = f"""
src AS (SELECT DISTINCT id, acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on,
               tags, contact, remark, updated_at FROM source_state),
src1 AS (SELECT * FROM src WHERE id IN (SELECT id FROM src GROUP BY id HAVING count(*) = 1)),
cur AS (SELECT DISTINCT id, acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on,
               tags, contact, remark, updated_at, eff_from_dt FROM base_versions WHERE eff_to_dt = {OPEN}),
cur1 AS (SELECT * FROM cur WHERE id IN (SELECT id FROM cur GROUP BY id HAVING count(*) = 1)),
amb AS (SELECT id FROM src GROUP BY id HAVING count(*) > 1 UNION SELECT id FROM cur GROUP BY id HAVING count(*) > 1),
s AS (SELECT max(snapshot_dt) AS s FROM source_state),
pairs AS (
  SELECT c.*, r.acct_no AS r_acct_no, r.party_id AS r_party_id, r.holder_name AS r_holder_name, r.segment AS r_segment,
         r.status AS r_status, r.currency AS r_currency, r.balance AS r_balance, r.rate AS r_rate, r.opened_on AS r_opened_on,
         r.tags AS r_tags, r.contact AS r_contact, r.remark AS r_remark, r.updated_at AS r_updated_at
  FROM cur1 c JOIN src1 r ON c.id = r.id
  WHERE c.acct_no IS DISTINCT FROM r.acct_no OR c.party_id IS DISTINCT FROM r.party_id
     OR c.holder_name IS DISTINCT FROM r.holder_name OR c.segment IS DISTINCT FROM r.segment
     OR c.status IS DISTINCT FROM r.status OR c.currency IS DISTINCT FROM r.currency
     OR c.balance IS DISTINCT FROM r.balance OR c.rate IS DISTINCT FROM r.rate
     OR c.opened_on IS DISTINCT FROM r.opened_on OR c.tags IS DISTINCT FROM r.tags
     OR c.contact IS DISTINCT FROM r.contact OR c.remark IS DISTINCT FROM r.remark),
derived AS (
  SELECT id, acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on, tags, contact, remark,
         updated_at, eff_from_dt, CAST(s.s - 1 AS DATE) AS eff_to_dt FROM pairs, s
  UNION ALL
  SELECT id, r_acct_no, r_party_id, r_holder_name, r_segment, r_status, r_currency, r_balance, r_rate, r_opened_on,
         r_tags, r_contact, r_remark, r_updated_at, s.s, {OPEN} FROM pairs, s
  UNION ALL
  SELECT c.id, c.acct_no, c.party_id, c.holder_name, c.segment, c.status, c.currency, c.balance, c.rate, c.opened_on,
         c.tags, c.contact, c.remark, c.updated_at, c.eff_from_dt, CAST(s.s - 1 AS DATE) FROM cur1 c, s
  WHERE c.id NOT IN (SELECT id FROM src) 
  UNION ALL
  SELECT r.id, r.acct_no, r.party_id, r.holder_name, r.segment, r.status, r.currency, r.balance, r.rate, r.opened_on,
         r.tags, r.contact, r.remark, r.updated_at, s.s, {OPEN} FROM src1 r, s
  WHERE r.id NOT IN (SELECT id FROM cur))
"""

INCREMENT_FROM_SNAPSHOT = f"WITH {_SNAPSHOT} SELECT * FROM derived"

SNAPSHOT_MERGED_REPLICA = f"""
WITH {_SNAPSHOT},
inc AS (SELECT *, last_day(eff_from_dt) AS eff_from_month, last_day(eff_to_dt) AS eff_to_month FROM derived)
{_apply('base_versions', 'inc')}
"""

DELETED_ENTITIES = f"""
SELECT id, min(acct_no) AS acct_no FROM base_versions b
WHERE eff_to_dt = {OPEN} AND NOT EXISTS (SELECT 1 FROM source_state s WHERE s.id = b.id) GROUP BY id
"""

SNAPSHOT_DUPLICATE_IDS = """
SELECT id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM source_state GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
"""

AS_OF_2024_07_15 = BOTH + "\nSELECT * FROM m2 WHERE eff_from_dt <= DATE '2024-07-15' AND DATE '2024-07-15' <= eff_to_dt"

ENTITY_HISTORY = BOTH + f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY id ORDER BY eff_from_dt) AS INTEGER) AS version_no,
       eff_to_month = {OPEN} AS is_current FROM m2
"""

_PAIRS = """
, d AS (SELECT DISTINCT * FROM m2),
pairs AS (
  SELECT p.id, p.eff_from_dt AS prev_eff_from_dt, r.eff_from_dt,
         p.party_id AS p_party_id, r.party_id, p.holder_name AS p_holder_name, r.holder_name,
         p.segment AS p_segment, r.segment, p.status AS p_status, r.status, p.currency AS p_currency, r.currency,
         p.balance AS p_balance, r.balance, p.rate AS p_rate, r.rate, p.opened_on AS p_opened_on, r.opened_on,
         p.tags AS p_tags, r.tags, p.contact AS p_contact, r.contact, p.remark AS p_remark, r.remark
  FROM d r JOIN d p ON p.id = r.id
  WHERE p.eff_from_dt = (SELECT max(x.eff_from_dt) FROM d x WHERE x.id = r.id AND x.eff_from_dt < r.eff_from_dt))
"""

VERSION_CHANGES = BOTH + _PAIRS + """
SELECT id, prev_eff_from_dt, eff_from_dt, list_filter([
  CASE WHEN p_party_id IS DISTINCT FROM party_id THEN 'party_id' END,
  CASE WHEN p_holder_name IS DISTINCT FROM holder_name THEN 'holder_name' END,
  CASE WHEN p_segment IS DISTINCT FROM segment THEN 'segment' END,
  CASE WHEN p_status IS DISTINCT FROM status THEN 'status' END,
  CASE WHEN p_currency IS DISTINCT FROM currency THEN 'currency' END,
  CASE WHEN p_balance IS DISTINCT FROM balance THEN 'balance' END,
  CASE WHEN p_rate IS DISTINCT FROM rate THEN 'rate' END,
  CASE WHEN p_opened_on IS DISTINCT FROM opened_on THEN 'opened_on' END,
  CASE WHEN p_tags IS DISTINCT FROM tags THEN 'tags' END,
  CASE WHEN p_contact IS DISTINCT FROM contact THEN 'contact' END,
  CASE WHEN p_remark IS DISTINCT FROM remark THEN 'remark' END], lambda x: x IS NOT NULL) AS changed_columns
FROM pairs
"""

STATUS_TRANSITIONS = BOTH + _PAIRS + """
SELECT p_status AS from_status, status AS to_status, count(*) AS transitions
FROM pairs WHERE p_status IS DISTINCT FROM status GROUP BY ALL
"""

COLLAPSED_NOOP_VERSIONS = BOTH + """
, d AS (SELECT DISTINCT * FROM m2),
dup AS (SELECT DISTINCT id FROM d GROUP BY id, eff_from_dt HAVING count(*) > 1),
o AS (SELECT *, lag(eff_to_dt) OVER w AS p_to,
        lag(struct_pack(acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on, tags, contact, remark)) OVER w AS p_biz,
        struct_pack(acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on, tags, contact, remark) AS biz
      FROM d WINDOW w AS (PARTITION BY id ORDER BY eff_from_dt)),
g AS (SELECT *, sum(CASE WHEN id IN (SELECT id FROM dup) OR p_to IS NULL OR p_to + 1 <> eff_from_dt
                              OR p_biz IS DISTINCT FROM biz THEN 1 ELSE 0 END)
                OVER (PARTITION BY id ORDER BY eff_from_dt ROWS UNBOUNDED PRECEDING) AS chain FROM o),
c AS (SELECT id, chain, count(*) AS n, min(eff_from_dt) AS first_from, arg_max(eff_to_dt, eff_from_dt) AS last_to FROM g GROUP BY id, chain)
SELECT g.id, g.acct_no, g.party_id, g.holder_name, g.segment, g.status, g.currency, g.balance, g.rate, g.opened_on,
       g.tags, g.contact, g.remark, g.updated_at, g.eff_from_dt,
       CASE WHEN c.n > 1 THEN c.last_to ELSE g.eff_to_dt END AS eff_to_dt, g.eff_from_month,
       CASE WHEN c.n > 1 THEN last_day(c.last_to) ELSE g.eff_to_month END AS eff_to_month
FROM g JOIN c ON g.id = c.id AND g.chain = c.chain AND g.eff_from_dt = c.first_from
"""

MONTHLY_OPEN_COUNTS = BOTH + """
, months AS (SELECT CAST(last_day(m) AS DATE) AS month_end
             FROM range(DATE '2015-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) t(m))
SELECT month_end, lower(trim(segment)) AS segment, count(DISTINCT id) AS open_ids
FROM months JOIN m2 ON m2.eff_from_dt <= month_end AND month_end <= m2.eff_to_dt
GROUP BY ALL
"""

_LOADS = [("incr_batch", f"load_id = {n}") for n in (1, 2, 3, 4)] + [("incr_batch2", f"load_id = {n}") for n in (5, 6)]
_FIGURES = """
figures AS (SELECT step, month_end, lower(trim(segment)) AS segment, count(DISTINCT id) AS open_ids
            FROM months JOIN states ON eff_from_dt <= month_end AND month_end <= eff_to_dt GROUP BY ALL)
"""

FIGURES_CHANGED_BY_LOAD = _chain(_LOADS) + """
, months AS (SELECT CAST(last_day(m) AS DATE) AS month_end
             FROM range(DATE '2015-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) t(m))
, states AS (""" + " UNION ALL ".join(
    f"SELECT {n} AS step, id, segment, eff_from_dt, eff_to_dt FROM {'m' + str(n) if n else 'base_versions'}" for n in range(7)) + "), " + _FIGURES + """
SELECT CAST(load_id AS BIGINT) AS load_id, month_end, segment, CAST(sum(before) AS BIGINT) AS open_ids_before, CAST(sum(after) AS BIGINT) AS open_ids_after
FROM (SELECT step AS load_id, month_end, segment, 0 AS before, open_ids AS after FROM figures WHERE step > 0
      UNION ALL SELECT step + 1, month_end, segment, open_ids, 0 FROM figures WHERE step < 6)
GROUP BY ALL HAVING sum(before) <> sum(after)
"""

CLOSINGS_PER_MONTH = BOTH + f"""
SELECT eff_to_month, count(*) AS closed_rows, count(DISTINCT id) AS distinct_ids FROM m2
WHERE eff_to_month <> {OPEN} GROUP BY eff_to_month
"""

PARTY_CURRENT_HOLDINGS = BOTH + f"""
SELECT party_id, count(DISTINCT id) AS open_accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM (SELECT DISTINCT * FROM m2 WHERE eff_to_month = {OPEN}) GROUP BY party_id
"""

HOLDINGS_OVER_TIME = BOTH + """
, v AS (SELECT DISTINCT * EXCLUDE (eff_from_month, eff_to_month) FROM m2 WHERE eff_from_dt <= eff_to_dt)
, cuts AS (SELECT party_id, eff_from_dt AS d FROM v UNION SELECT party_id, eff_to_dt + 1 FROM v)
, pieces AS (SELECT party_id, d, lead(d) OVER (PARTITION BY party_id ORDER BY d) AS stop FROM cuts)
, held AS (SELECT p.party_id, d, stop, count(DISTINCT id) AS accounts, sum(balance) AS total
           FROM pieces p JOIN v ON v.party_id IS NOT DISTINCT FROM p.party_id AND eff_from_dt <= d AND d <= eff_to_dt GROUP BY ALL)
, marked AS (SELECT *, CASE WHEN lag(stop) OVER w = d AND lag(accounts) OVER w = accounts AND lag(total) OVER w IS NOT DISTINCT FROM total
                            THEN 0 ELSE 1 END AS fresh FROM held WINDOW w AS (PARTITION BY party_id ORDER BY d))
, numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY party_id ORDER BY d) AS range_no FROM marked)
SELECT party_id, min(d) AS from_dt, CAST(max(stop) - 1 AS DATE) AS to_dt, min(accounts) AS accounts, CAST(min(total) AS DECIMAL(28,2)) AS total_balance
FROM numbered GROUP BY party_id, range_no
"""

HEAVY_PARTIES = BOTH + f"""
SELECT CAST(row_number() OVER (ORDER BY open_accounts DESC, party_id) AS INTEGER) AS rank, party_id, open_accounts
FROM (SELECT party_id, count(DISTINCT id) AS open_accounts FROM m2 WHERE eff_to_month = {OPEN} GROUP BY party_id)
ORDER BY rank LIMIT 10
"""

CURRENT_TABLE = BOTH + f"""
SELECT id, acct_no, party_id, holder_name, segment, status, currency, balance, rate, opened_on, tags, contact, remark,
       updated_at, eff_from_dt
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY eff_from_dt DESC, updated_at DESC NULLS LAST) AS rn
      FROM m2 WHERE eff_to_month = {OPEN}) WHERE rn = 1
"""

MERGE_PLAN = f"""
WITH {_CLOSING},
t AS (SELECT b.eff_to_month, b.eff_from_month,
             EXISTS (SELECT 1 FROM closing c WHERE c.id = b.id AND c.eff_from_dt = b.eff_from_dt) AS matched
      FROM base_versions b
      WHERE b.eff_to_month = {OPEN} AND b.eff_from_month IN (SELECT eff_from_month FROM closing)),
r AS (SELECT eff_to_month, eff_from_month, count(*) FILTER (WHERE matched) AS removed_rows,
             count(*) FILTER (WHERE NOT matched) AS surviving_rows
      FROM t GROUP BY ALL HAVING count(*) FILTER (WHERE matched) > 0),
a AS (SELECT last_day(eff_to_dt) AS eff_to_month, last_day(eff_from_dt) AS eff_from_month, count(*) AS appended_rows
      FROM incr_batch WHERE {VALID} GROUP BY ALL)
SELECT COALESCE(r.eff_to_month, a.eff_to_month) AS eff_to_month, COALESCE(r.eff_from_month, a.eff_from_month) AS eff_from_month,
       COALESCE(removed_rows, 0) AS removed_rows, COALESCE(surviving_rows, 0) AS surviving_rows,
       COALESCE(appended_rows, 0) AS appended_rows,
       CASE WHEN COALESCE(removed_rows, 0) > 0 AND COALESCE(surviving_rows, 0) = 0 THEN 'drop'
            WHEN COALESCE(removed_rows, 0) > 0 THEN 'rewrite' ELSE 'append' END AS action
FROM r FULL JOIN a ON r.eff_to_month = a.eff_to_month AND r.eff_from_month = a.eff_from_month
"""

ARRIVED_ROWS_BY_LOAD = f"""
SELECT load_id, count(*) AS rows,
       count(*) FILTER (WHERE NOT (({VALID}) IS TRUE)) AS invalid_rows,
       count(*) FILTER (WHERE ({VALID}) IS TRUE AND eff_to_dt <> {OPEN}) AS closing_rows,
       count(*) FILTER (WHERE ({VALID}) IS TRUE AND eff_to_dt = {OPEN}) AS open_rows,
       count(DISTINCT id) AS distinct_ids, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM incr_batch GROUP BY load_id
"""

# Query name -> reference SQL.
MERGED_WITH_LOAD_ID = (
    BOTH.replace("AS eff_to_month FROM incr", "AS eff_to_month, load_id FROM incr")
    .replace("FROM base_versions t", "FROM (SELECT *, NULL::BIGINT AS load_id FROM base_versions) t")
    + "\nSELECT * FROM m2"
)

PURGED_REPLICA = BOTH + f"""
SELECT * FROM m2 WHERE id NOT IN (
  SELECT id FROM base_versions WHERE eff_to_dt = {OPEN} AND id NOT IN (SELECT id FROM source_state))"""

CORRECTED_REPLICA = """
WITH known AS (SELECT DISTINCT id, holder_name, contact FROM source_state),
     fixes AS (SELECT * FROM known WHERE id IN (SELECT id FROM known GROUP BY id HAVING count(*) = 1))
SELECT b.* REPLACE (CASE WHEN f.id IS NULL THEN b.holder_name ELSE f.holder_name END AS holder_name,
                    CASE WHEN f.id IS NULL THEN b.contact ELSE f.contact END AS contact)
FROM base_versions b LEFT JOIN fixes f USING (id)"""

# Per load, all but the seconds.  Each stored row has the load that wrote it (0: the base) and the first later one that removes it.
LOAD_STATISTICS = f"""
WITH arrived AS (SELECT load_id, id, eff_from_dt, eff_to_dt FROM incr_batch UNION ALL SELECT load_id, id, eff_from_dt, eff_to_dt FROM incr_batch2),
     valid AS (SELECT * FROM arrived WHERE {VALID}),
     stored AS (SELECT 0 AS written, id, eff_from_dt, eff_to_dt, eff_from_month AS month FROM base_versions
                UNION ALL SELECT load_id, id, eff_from_dt, eff_to_dt, last_day(eff_from_dt) FROM valid),
     lives AS (SELECT s.*, (SELECT min(c.load_id) FROM valid c WHERE c.eff_to_dt <> {OPEN} AND s.eff_to_dt = {OPEN} AND c.id = s.id
                            AND c.eff_from_dt = s.eff_from_dt AND c.load_id > s.written) AS removed FROM stored s),
     loads AS (SELECT load_id, count(*) AS n FROM arrived GROUP BY load_id),
     months AS (SELECT l.load_id, s.month, count(*) FILTER (s.removed = l.load_id) AS gone,
                       count(*) FILTER (s.written < l.load_id AND (s.removed IS NULL OR s.removed > l.load_id)) AS still
                FROM loads l, lives s WHERE s.eff_to_dt = {OPEN} GROUP BY ALL HAVING gone > 0),
     totals AS (SELECT l.load_id, count(*) FILTER (s.eff_to_dt = {OPEN}) AS open_rows, count(*) FILTER (s.eff_to_dt <> {OPEN}) AS closed_rows
                FROM loads l, lives s WHERE s.written <= l.load_id AND (s.removed IS NULL OR s.removed > l.load_id) GROUP BY ALL)
SELECT load_id, n - (SELECT count(*) FROM valid v WHERE v.load_id = l.load_id) AS invalid_rows,
       coalesce((SELECT sum(gone) FROM months m WHERE m.load_id = l.load_id), 0)::BIGINT AS removed_rows,
       (SELECT count(*) FROM valid v WHERE v.load_id = l.load_id) AS appended_rows,
       (SELECT count(*) FROM months m WHERE m.load_id = l.load_id) AS touched_months,
       (SELECT count(*) FROM months m WHERE m.load_id = l.load_id AND still = 0) AS emptied_months, open_rows, closed_rows
FROM loads l JOIN totals USING (load_id)"""

ORACLE_SQL: dict[str, str] = {
    "overlapping_merges": MERGED_BOTH_LOADS,
    "merge_with_new_column": MERGED_WITH_LOAD_ID,
    "purge_accounts": PURGED_REPLICA,
    "correct_past_versions": CORRECTED_REPLICA,
    "initial_load_parquet": BASE_REPLICA,
    "initial_load_orc": BASE_REPLICA,
    "write_compressed": BASE_REPLICA,
    "convert_replica_format": BASE_REPLICA,
    "undo_last_load": BASE_REPLICA,
    "scd2_merge_dynamic": MERGED_FIRST_LOAD,
    "scd2_merge_staged": MERGED_FIRST_LOAD,
    "resume_staged_merge": MERGED_FIRST_LOAD,
    "idempotent_merge": MERGED_FIRST_LOAD,
    "streaming_increment_merge": MERGED_LOAD_BY_LOAD_FIRST,
    "merge_two_loads": MERGED_BOTH_LOADS,
    "compact_replica": MERGED_BOTH_LOADS,
    "replay_increments": MERGED_LOAD_BY_LOAD_BOTH,
    "snapshot_merge": SNAPSHOT_MERGED_REPLICA,
    "append_increment": APPENDED_INCREMENT,
    "dynamic_partition_overwrite": DYNAMIC_OVERWRITE_WITH_SURVIVORS,
    "replace_partitions": REPLACED_TOUCHED_PARTITIONS,
    "stage_increment": VALID_PREPARED_INCREMENT,
    "current_table_refresh": CURRENT_TABLE,
    "current_table_incremental": CURRENT_TABLE,
    "prepare_increment": PREPARED_INCREMENT,
    "validate_increment": INVALID_INCREMENT_ROWS,
    "closing_keys": CLOSING_KEYS,
    "touched_months": TOUCHED_MONTHS,
    "open_versions": OPEN_VERSIONS,
    "touched_open_rows": TOUCHED_OPEN_ROWS,
    "new_entities": NEW_ENTITY_ROWS,
    "surviving_open_rows": SURVIVING_OPEN_ROWS,
    "union_versions": UNION_OF_SURVIVORS_AND_INCREMENT,
    "emptied_partitions": EMPTIED_OPEN_PARTITIONS,
    "merge_plan": MERGE_PLAN,
    "classify_increment_rows": CLASSIFIED_INCREMENT_ROWS,
    "increment_profile": INCREMENT_PROFILE,
    "duplicate_increment_rows": DUPLICATE_INCREMENT_ROWS,
    "orphan_closing_rows": ORPHAN_CLOSING_ROWS,
    "late_arriving_rows": LATE_ROWS,
    "replica_row_counts": REPLICA_ROW_COUNTS,
    "partition_row_counts": PARTITION_ROW_COUNTS,
    "reconcile_open": RECONCILE_OPEN,
    "reconcile_closed": RECONCILE_CLOSED,
    "reconcile_counts_literal": RECONCILE_COUNTS_LITERAL,
    "reconcile_rows": EMPTY_REPLICA_DIFF,
    "compare_replicas": EMPTY_PARTITION_DIFF,
    "multiple_open_versions": MULTIPLE_OPEN_VERSIONS,
    "overlapping_versions": OVERLAPPING_VERSIONS,
    "version_gaps": VERSION_GAPS,
    "duplicate_versions": DUPLICATE_VERSIONS,
    "month_column_mismatch": MONTH_COLUMN_MISMATCH,
    "increment_from_snapshot": INCREMENT_FROM_SNAPSHOT,
    "deleted_entities": DELETED_ENTITIES,
    "snapshot_duplicate_ids": SNAPSHOT_DUPLICATE_IDS,
    "as_of_snapshot": AS_OF_2024_07_15,
    "entity_history": ENTITY_HISTORY,
    "version_changes": VERSION_CHANGES,
    "status_transitions": STATUS_TRANSITIONS,
    "collapse_noop_versions": COLLAPSED_NOOP_VERSIONS,
    "monthly_open_counts": MONTHLY_OPEN_COUNTS,
    "closings_per_month": CLOSINGS_PER_MONTH,
    "party_current_holdings": PARTY_CURRENT_HOLDINGS,
    "heavy_parties": HEAVY_PARTIES,
    "party_holdings_history": HOLDINGS_OVER_TIME,
    "refresh_monthly_mart": FIGURES_CHANGED_BY_LOAD,
    "load_monitor": ARRIVED_ROWS_BY_LOAD,
}
