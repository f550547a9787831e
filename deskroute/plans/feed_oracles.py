"""Reference SQL for the change-feed and audit-log queries, in plain DuckDB SQL.

The change feed is stated with whole-ticket windows and a direct pairing of every row with every
later update or delete of its ticket that no delete separates from it; the DataFrame plans use
bucketed running aggregates and rank lists instead. Tables are registered as views under their
own names.
"""

from __future__ import annotations

_DISTINCT = "d AS (SELECT DISTINCT * FROM assignment_changes)"

DEDUPE_CHANGES = "SELECT DISTINCT * FROM assignment_changes"

LATE_CHANGES = f"""
WITH {_DISTINCT},
m AS (SELECT change_id, ticket, changed_at,
             max(changed_at) OVER (ORDER BY change_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM d)
SELECT change_id, ticket, changed_at, epoch_us(prev_max) - epoch_us(changed_at) AS lateness_us
FROM m WHERE changed_at < prev_max"""

_KEYED = f"""{_DISTINCT},
k AS (SELECT *, CASE WHEN lower(trim(op)) IN ('insert', 'update') THEN 'U'
                     WHEN lower(trim(op)) = 'delete' THEN 'D' END AS kind FROM d),
kk AS (SELECT * FROM k WHERE kind IS NOT NULL)"""

AUDIT_FROM_CHANGES = f"""
WITH {_KEYED},
s AS (SELECT *, lag(kind) OVER w AS pk, lag(status) OVER w AS ps
      FROM kk WINDOW w AS (PARTITION BY ticket ORDER BY change_id)),
l AS (SELECT change_id, ticket,
             CASE WHEN kind = 'U' AND pk IS DISTINCT FROM 'U' THEN 'INSERT'
                  WHEN kind = 'U' THEN 'UPDATE'
                  WHEN pk = 'U' THEN 'DELETE' END AS action_type,
             changed_at AS action_time,
             CASE WHEN pk = 'U' THEN ps END AS old_status,
             CASE WHEN kind = 'U' THEN status END AS new_status
      FROM s)
SELECT row_number() OVER (ORDER BY change_id) AS log_id, change_id, ticket, action_type,
       action_time, old_status, new_status
FROM l WHERE action_type IS NOT NULL"""

LATEST_TICKET_STATUS = f"""
WITH {_KEYED},
r AS (SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY change_id DESC) AS rn FROM kk)
SELECT ticket, kind = 'U' AS is_live, CASE WHEN kind = 'U' THEN status END AS status,
       change_id AS last_change_id, changed_at AS last_changed_at
FROM r WHERE rn = 1"""




def _applied(ops: tuple[str, ...]) -> str:
    wanted = ", ".join(f"'{o}'" for o in ops)
    return f"""{_DISTINCT},
a AS (SELECT *, lower(trim(op)) AS o FROM d WHERE lower(trim(op)) IN ({wanted})),
dels AS (SELECT ticket, change_id FROM a WHERE o = 'delete' AND ticket IS NOT NULL),
upds AS (SELECT ticket, change_id, status FROM a WHERE o = 'update' AND ticket IS NOT NULL),
rws AS (SELECT ticket, CAST(NULL AS BIGINT) AS born, status AS s0
        FROM request_automation WHERE ticket IS NOT NULL
        UNION ALL
        SELECT ticket, change_id, status FROM a WHERE o = 'insert' AND ticket IS NOT NULL),
acts AS (SELECT ticket, change_id, o, status, changed_at FROM a
         WHERE o IN ('update', 'delete') AND ticket IS NOT NULL),
alive AS (
  SELECT c.change_id, c.ticket, c.o, c.status, c.changed_at, r.born, r.s0,
         row_number() OVER () AS pair_id
  FROM acts c JOIN rws r ON r.ticket = c.ticket AND (r.born IS NULL OR r.born < c.change_id)
  WHERE NOT EXISTS (SELECT 1 FROM dels x WHERE x.ticket = c.ticket AND x.change_id < c.change_id
                    AND (r.born IS NULL OR x.change_id > r.born))),
last_upd AS (
  SELECT p.pair_id, max(u.change_id) AS uid FROM alive p JOIN upds u
    ON u.ticket = p.ticket AND u.change_id < p.change_id AND (p.born IS NULL OR u.change_id > p.born)
  GROUP BY p.pair_id),
log AS (
  SELECT change_id, ticket, 'INSERT' AS action_type, changed_at AS action_time,
         CAST(NULL AS VARCHAR) AS old_status, status AS new_status
  FROM a WHERE o = 'insert'
  UNION ALL
  SELECT p.change_id, p.ticket, CASE WHEN p.o = 'update' THEN 'UPDATE' ELSE 'DELETE' END,
         p.changed_at, CASE WHEN l.uid IS NOT NULL THEN u.status ELSE p.s0 END,
         CASE WHEN p.o = 'update' THEN p.status END
  FROM alive p LEFT JOIN last_upd l USING (pair_id) LEFT JOIN upds u ON u.change_id = l.uid)"""


def _log_sql(ops: tuple[str, ...]) -> str:
    return f"WITH {_applied(ops)}\nSELECT * FROM log"


APPLY_ASSIGNMENT_CHANGES = _log_sql(("insert", "update", "delete"))
AUDITED_INSERT = _log_sql(("insert",))
AUDITED_UPDATE = _log_sql(("update",))
AUDITED_DELETE = _log_sql(("delete",))

MERGED_ASSIGNMENTS = f"""
WITH {_applied(("insert", "update", "delete"))},
ld AS (SELECT ticket, max(change_id) AS ld_id FROM dels GROUP BY ticket),
lu AS (SELECT u.ticket, u.change_id AS lu_id, u.status AS lu_status FROM upds u
       WHERE u.change_id = (SELECT max(change_id) FROM upds v WHERE v.ticket = u.ticket))
SELECT t.ticket, t.requestor, t.filed_against, t.ticket_type, t.priority, t.severity,
       t.days_open, t.dev_id, t.task_description, t.category, t.skill, t.n_issues, t.document,
       CASE WHEN lu.lu_id IS NOT NULL THEN lu.lu_status ELSE t.status END AS status
FROM request_automation t LEFT JOIN ld USING (ticket) LEFT JOIN lu USING (ticket)
WHERE ld.ld_id IS NULL
UNION ALL
SELECT i.ticket, NULL, NULL, NULL, NULL, NULL, NULL, i.dev_id, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN lu.lu_id > i.change_id THEN lu.lu_status ELSE i.status END
FROM a i LEFT JOIN ld USING (ticket) LEFT JOIN lu USING (ticket)
WHERE i.o = 'insert' AND (ld.ld_id IS NULL OR i.change_id > ld.ld_id)"""

APPEND_AUDIT_LOG = f"""
WITH {_applied(("insert", "update", "delete"))},
m AS (SELECT coalesce(max(log_id), 0) AS top FROM assignment_log)
SELECT m.top + row_number() OVER (ORDER BY change_id, action_type, old_status NULLS FIRST)
         AS log_id,
       ticket, action_type, action_time, old_status, new_status
FROM log, m"""

STREAM_AUDIT = f"""
WITH q AS ({AUDIT_FROM_CHANGES})
SELECT change_id, ticket, action_type, action_time, old_status, new_status FROM q"""
STREAM_APPLY_CHANGES = APPLY_ASSIGNMENT_CHANGES

TICKET_HISTORY = "SELECT * FROM assignment_log WHERE ticket = 17"

UPDATE_LOG_STATUS = """
SELECT log_id, ticket, action_type, action_time, old_status,
       CASE WHEN ticket = 17 THEN 'Not Assigned' ELSE new_status END AS new_status
FROM assignment_log"""

DELETE_LOG_ROWS = "SELECT * FROM assignment_log WHERE NOT coalesce(ticket = 17, false)"

LOG_ANOMALIES = """
SELECT log_id, ticket, action_type, 'null_ticket' AS rule_name FROM assignment_log
WHERE ticket IS NULL
UNION ALL
SELECT log_id, ticket, action_type, 'bad_action' FROM assignment_log
WHERE action_type IS NULL OR action_type NOT IN ('INSERT', 'UPDATE', 'DELETE')
UNION ALL
SELECT log_id, ticket, action_type, 'insert_with_old' FROM assignment_log
WHERE action_type = 'INSERT' AND old_status IS NOT NULL
UNION ALL
SELECT log_id, ticket, action_type, 'delete_with_new' FROM assignment_log
WHERE action_type = 'DELETE' AND new_status IS NOT NULL"""

STATUS_TRANSITION_COUNTS = """
SELECT action_type, old_status, new_status, count(*) AS n_rows,
       count(DISTINCT ticket) AS n_tickets, min(action_time) AS first_time,
       max(action_time) AS last_time
FROM assignment_log GROUP BY action_type, old_status, new_status"""

DAILY_LOG_ACTIVITY = """
SELECT CAST(timezone('UTC', action_time) AS DATE) AS log_date, action_type, count(*) AS n_rows,
       count(DISTINCT ticket) AS n_tickets
FROM assignment_log GROUP BY 1, 2"""


def all_sql() -> dict[str, str]:
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)}
