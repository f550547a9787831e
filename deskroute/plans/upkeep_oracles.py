"""Reference SQL for the jobs of `upkeep`, in plain DuckDB SQL with whole-group windows."""

from __future__ import annotations

from deskroute.plans.feed_oracles import AUDIT_FROM_CHANGES as _AUDIT
from deskroute.plans.feed_oracles import MERGED_ASSIGNMENTS as _MERGED
from deskroute.plans.oracles import _BASE, _POOL_CASE, _with

_FOLDED_POOLS = """ranked AS (
  SELECT *, lower(mapped_filed_against) AS pool,
         row_number() OVER (PARTITION BY mapped_filed_against ORDER BY n_issues NULLS FIRST, dev_id) AS dev_rank,
         count(*) OVER (PARTITION BY mapped_filed_against) AS n FROM pools)"""

ASSIGN_BEST_MATCH = _with("""
SELECT t.ticket, requestor, filed_against, ticket_type, priority, severity, days_open, dev_id,
       task_description, category, skill, n_issues, document, 'Assigned' AS status,
       CASE t.tier WHEN 0 THEN 'FiledAgainst matches Category' WHEN 1 THEN 'TicketType matches Skill'
                   ELSE 'FiledAgainst matches mapped_filed_against' END AS match_reason
FROM dealt t JOIN turns c ON t.tier = c.tier AND t.k = c.k AND (t.r - 1) % c.n + 1 = c.turn
""", _BASE + """,
cand AS (SELECT 0 AS tier, trim(lower(category)) AS k, * FROM pools
         UNION ALL SELECT 1, trim(lower(skill)), * FROM pools
         UNION ALL SELECT 2, trim(lower(mapped_filed_against)), * FROM pools),
turns AS (SELECT *, row_number() OVER (PARTITION BY tier, k ORDER BY n_issues NULLS FIRST, dev_id) AS turn,
                 count(*) OVER (PARTITION BY tier, k) AS n FROM cand WHERE k IS NOT NULL),
tiers AS (SELECT *, trim(lower(filed_against)) AS fa, trim(lower(ticket_type)) AS tt,
                 CASE WHEN EXISTS (FROM turns WHERE tier = 0 AND k = trim(lower(filed_against))) THEN 0
                      WHEN EXISTS (FROM turns WHERE tier = 1 AND k = trim(lower(ticket_type))) THEN 1
                      WHEN EXISTS (FROM turns WHERE tier = 2 AND k = trim(lower(filed_against))) THEN 2 END AS tier
          FROM vw),
keyed AS (SELECT *, CASE tier WHEN 1 THEN tt ELSE fa END AS k FROM tiers WHERE tier IS NOT NULL),
dealt AS (SELECT *, row_number() OVER (PARTITION BY tier, k ORDER BY ticket) AS r FROM keyed)""")

REASSIGN_RETURNED_TICKETS = _with("""
SELECT a.ticket, requestor, filed_against, ticket_type, priority, severity, days_open,
       CASE WHEN hit THEN d.dev_id ELSE a.dev_id END, CASE WHEN hit THEN d.task_description ELSE a.task_description END,
       CASE WHEN hit THEN d.category ELSE a.category END, CASE WHEN hit THEN d.skill ELSE a.skill END,
       CASE WHEN hit THEN d.n_issues ELSE a.n_issues END, document, CASE WHEN hit THEN 'Assigned' ELSE status END
FROM request_automation a LEFT JOIN (
  SELECT w.ticket AS t, true AS hit, r.* FROM waiting w JOIN ranked r ON r.pool = w.pool AND (w.r - 1) % r.n + 1 = r.dev_rank) d
ON a.ticket = d.t AND lower(a.status) = 'not assigned'
""", _BASE + f""",
{_FOLDED_POOLS},
waiting AS (SELECT ticket, lower(FiledAgainst) AS pool, row_number() OVER (PARTITION BY lower(FiledAgainst) ORDER BY ticket) AS r
            FROM uniq WHERE ticket IN (SELECT ticket FROM request_automation WHERE lower(status) = 'not assigned'))""")

# The same two statements, over the merged table and over the tickets that are new to it.
RUN_DAILY_CYCLE = f"""
WITH merged AS ({_MERGED}),
returned AS ({REASSIGN_RETURNED_TICKETS.replace("request_automation", "merged")}),
assigned AS ({ASSIGN_BEST_MATCH.replace("FROM vw)", """FROM vw WHERE ticket NOT IN (SELECT ticket FROM merged WHERE ticket IS NOT NULL)
   AND ticket NOT IN (SELECT ticket FROM assignment_changes WHERE lower(trim(op)) = 'delete'))""")})
SELECT * FROM returned UNION ALL SELECT * EXCLUDE (match_reason) FROM assigned"""

REBALANCE_ASSIGNMENTS = f"""
WITH pools AS (SELECT dev_id, {_POOL_CASE} AS pool FROM developers),
held AS (SELECT a.ticket, dev_id, pool, row_number() OVER (PARTITION BY dev_id ORDER BY a.ticket NULLS FIRST) AS nth
         FROM request_automation a JOIN pools USING (dev_id) WHERE lower(status) <> 'resolved' OR status IS NULL),
loads AS (SELECT dev_id, p.pool, count(h.dev_id) AS load FROM pools p LEFT JOIN held h USING (dev_id) GROUP BY ALL),
targets AS (SELECT *, sum(load) OVER w // count(*) OVER w + CASE WHEN
              row_number() OVER (PARTITION BY pool ORDER BY load DESC, dev_id) <= sum(load) OVER w % count(*) OVER w
              THEN 1 ELSE 0 END AS target FROM loads WINDOW w AS (PARTITION BY pool)),
given AS (SELECT h.*, row_number() OVER (PARTITION BY h.pool ORDER BY ticket NULLS FIRST, dev_id) AS k
          FROM held h JOIN targets USING (dev_id) WHERE nth > target),
free AS (SELECT dev_id, pool, target - load AS n, sum(target - load) OVER (PARTITION BY pool ORDER BY dev_id) AS upto
         FROM targets WHERE target > load)
SELECT ticket, g.pool, g.dev_id, f.dev_id FROM given g JOIN free f ON f.pool = g.pool AND k > upto - n AND k <= upto"""

REFRESH_ASSIGNMENTS = _with("""
SELECT a.ticket, CASE WHEN t.ticket IS NULL THEN a.requestor ELSE t.requestor END,
       CASE WHEN t.ticket IS NULL THEN a.filed_against ELSE t.FiledAgainst END,
       CASE WHEN t.ticket IS NULL THEN a.ticket_type ELSE t.TicketType END,
       CASE WHEN t.ticket IS NULL THEN a.priority ELSE t.Priority END,
       CASE WHEN t.ticket IS NULL THEN a.severity ELSE t.Severity END,
       CASE WHEN t.ticket IS NULL THEN a.days_open ELSE t.daysOpen END, a.dev_id,
       CASE WHEN d.dev_id IS NULL THEN a.task_description ELSE d.task_description END,
       CASE WHEN d.dev_id IS NULL THEN a.category ELSE d.category END,
       CASE WHEN d.dev_id IS NULL THEN a.skill ELSE d.skill END,
       CASE WHEN d.dev_id IS NULL THEN a.n_issues ELSE d.n_issues END, a.document, a.status
FROM request_automation a LEFT JOIN uniq t ON a.ticket = t.ticket LEFT JOIN developers d ON a.dev_id = d.dev_id
""")

POOL_BACKLOG = f"""
WITH pools AS (SELECT dev_id, n_issues, {_POOL_CASE} AS pool FROM developers),
work AS (SELECT pool, a.ticket FROM request_automation a LEFT JOIN pools USING (dev_id)
         WHERE lower(status) <> 'resolved' OR status IS NULL),
declared AS (SELECT pool, count(*) AS n, sum(coalesce(n_issues, 0)) AS load FROM pools GROUP BY pool),
done AS (SELECT pool, count(*) AS n, count(DISTINCT ticket) AS t FROM work GROUP BY pool)
SELECT coalesce(d.pool, w.pool), coalesce(d.n, 0), coalesce(d.load, 0), coalesce(w.n, 0), coalesce(w.t, 0),
       coalesce(w.n, 0) - coalesce(d.load, 0)
FROM declared d FULL JOIN done w ON d.pool = w.pool"""

_HISTORY = f"""
audit AS ({_AUDIT}),
timed AS (SELECT *, max(action_time) OVER (PARTITION BY ticket ORDER BY change_id) AS since,
                 action_type = 'INSERT' OR action_type = 'UPDATE' AND new_status IS DISTINCT FROM old_status AS starts
          FROM audit),
marks AS (SELECT *, lead(since) OVER (PARTITION BY ticket ORDER BY change_id) AS until
          FROM timed WHERE starts OR action_type = 'DELETE'),
stints AS (SELECT ticket, row_number() OVER (PARTITION BY ticket ORDER BY change_id) AS step, new_status AS status,
                  since AS started_at, until AS ended_at, epoch_us(until) - epoch_us(since) AS duration_us
           FROM marks WHERE starts)"""

TICKET_STATUS_HISTORY = f"WITH {_HISTORY} SELECT * FROM stints"

STATUS_DWELL_TIMES = f"""
WITH {_HISTORY},
queues AS (SELECT DISTINCT ticket, CASE lower(FiledAgainst)
             WHEN 'hardware' THEN 'Hardware' WHEN 'access/login' THEN 'Access/Login'
             WHEN 'systems' THEN 'Systems' WHEN 'software' THEN 'Software' END AS queue FROM helpdesk_tickets)
SELECT queue, status, count(*), count(DISTINCT ticket), quantile_disc(duration_us, 0.5), quantile_disc(duration_us, 0.9),
       max(duration_us)
FROM stints LEFT JOIN queues USING (ticket) WHERE duration_us IS NOT NULL GROUP BY queue, status"""

DAILY_STATUS_FLOW = f"""
WITH {_HISTORY},
queues AS (SELECT DISTINCT ticket, CASE lower(FiledAgainst)
             WHEN 'hardware' THEN 'Hardware' WHEN 'access/login' THEN 'Access/Login'
             WHEN 'systems' THEN 'Systems' WHEN 'software' THEN 'Software' END AS queue FROM helpdesk_tickets),
dated AS (SELECT queue, status, CAST(timezone('UTC', started_at) AS DATE) AS first, CAST(timezone('UTC', ended_at) AS DATE) AS last
          FROM stints LEFT JOIN queues USING (ticket)),
days AS (SELECT CAST(unnest(generate_series(min(first), max(greatest(first, last)), INTERVAL 1 DAY)) AS DATE) AS day FROM dated)
SELECT day, queue, status, count(*) FILTER (first = day) AS entered, count(*) FILTER (last = day) AS gone,
       count(*) FILTER (last IS NULL OR last > day) AS still_open
FROM days JOIN dated ON first <= day GROUP BY ALL HAVING entered > 0 OR gone > 0 OR still_open > 0"""

RECONCILE_LOG = """
WITH last AS (SELECT * FROM assignment_log WHERE ticket IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY ticket ORDER BY log_id DESC) = 1),
c AS (SELECT l.ticket, l.log_id, l.action_type, l.new_status, count(a.ticket) AS n,
             coalesce(bool_or(a.ticket IS NOT NULL AND a.status IS NOT DISTINCT FROM l.new_status), false) AS agrees
      FROM last l LEFT JOIN request_automation a ON a.ticket = l.ticket GROUP BY ALL)
SELECT ticket, CASE WHEN action_type = 'DELETE' THEN 'deleted_but_present' WHEN n = 0 THEN 'logged_but_absent'
                    ELSE 'status_differs' END, log_id, action_type, new_status, n
FROM c WHERE CASE WHEN action_type = 'DELETE' THEN n > 0 ELSE NOT agrees END"""


def all_sql() -> dict[str, str]:
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_")}
