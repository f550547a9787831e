"""Reference SQL for the loading queries, in plain DuckDB SQL over the raw tables.

Lengths are counted in code points (DuckDB `length`), keys are checked with whole-table
grouping, and the queue and pool mappings are the CASE lists of the routing SQL.
"""

from __future__ import annotations

from deskroute.plans.oracles import _POOL_CASE, _TOPIC_CASE

_TICKET_LONG = """(length(requestor) > 100 OR length(ITOwner) > 100 OR length(FiledAgainst) > 100
  OR length(TicketType) > 100 OR length(RequestorSeniority) > 50 OR length(Severity) > 50
  OR length(Priority) > 50 OR length(Satisfaction) > 50)"""

LOAD_TICKETS = f"""
WITH ok AS (SELECT ticket FROM helpdesk_tickets WHERE ticket IS NOT NULL
            GROUP BY ticket HAVING count(DISTINCT helpdesk_tickets) = 1)
SELECT DISTINCT t.* FROM helpdesk_tickets t JOIN ok USING (ticket)
WHERE NOT coalesce({_TICKET_LONG}, false)"""

STREAM_INGEST_TICKETS = LOAD_TICKETS

_LIMITS = [("requestor", 100), ("RequestorSeniority", 50), ("ITOwner", 100),
           ("FiledAgainst", 100), ("TicketType", 100), ("Severity", 50), ("Priority", 50),
           ("Satisfaction", 50)]

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    ["SELECT ticket, 'null_key' AS violation, CAST(NULL AS VARCHAR) AS column_name, "
     "count(*) AS n_rows FROM helpdesk_tickets WHERE ticket IS NULL GROUP BY ticket",
     "SELECT ticket, 'repeated_key', NULL, count(*) FROM helpdesk_tickets "
     "WHERE ticket IS NOT NULL GROUP BY ticket HAVING count(*) > 1"]
    + [f"SELECT ticket, 'too_long', '{c}', count(*) FROM helpdesk_tickets "
       f"WHERE length({c}) > {n} GROUP BY ticket" for c, n in _LIMITS])

LOAD_REQUESTS = f"""
SELECT ticket_id, ticket_content, topic_category, {_TOPIC_CASE} AS category, flag
FROM service_requests
WHERE NOT coalesce(length(topic_category) > 100 OR length(flag) > 5, false)"""

LOAD_DEVELOPERS = f"""
WITH once AS (SELECT dev_id FROM developers WHERE dev_id IS NOT NULL
              GROUP BY dev_id HAVING count(*) = 1)
SELECT dev_id, task_description, category, skill, {_POOL_CASE} AS mapped_filed_against, n_issues
FROM developers JOIN once USING (dev_id)
WHERE NOT coalesce(length(task_description) > 255 OR length(category) > 100
                   OR length(skill) > 100, false)"""

SEQUENCE_IDS = """
SELECT row_number() OVER (ORDER BY ticket_id NULLS FIRST, ticket_content NULLS FIRST,
                                   topic_category NULLS FIRST, flag NULLS FIRST) AS seq_id,
       ticket_id, ticket_content, topic_category, flag
FROM service_requests"""


def all_sql() -> dict[str, str]:
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)}
