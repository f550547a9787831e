"""Reference SQL: what the vocabulary, ticket view and report queries return, in plain DuckDB SQL.

Each constant is a DuckDB query over the raw tables registered as views under their own names
(helpdesk_tickets, service_requests, developers, request_automation, assignment_changes,
assignment_log). Tests compare each query with its SQL as a multiset of rows. Matching, ranking and
dealing have no SQL here: their tests state expected rows worked out by hand.
"""

from __future__ import annotations

# -- shared building blocks -------------------------------------------------------------------

# Request topic -> queue, compared ignoring case but not spaces.
_TOPIC_CASE = """CASE lower(topic_category)
    WHEN 'hardware' THEN 'Hardware'
    WHEN 'access' THEN 'Access/Login'
    WHEN 'administrative rights' THEN 'Access/Login'
    WHEN 'miscellaneous' THEN 'Systems'
    WHEN 'hr support' THEN 'Systems'
    WHEN 'purchase' THEN 'Systems'
    WHEN 'storage' THEN 'Systems'
    WHEN 'internal project' THEN 'Software' END"""

# Developer category -> pool, compared ignoring case but not spaces.
_POOL_CASE = """CASE
    WHEN lower(category) IN ('backend', 'cloud', 'deployment', 'devops', 'database',
                             'database administration') THEN 'Systems'
    WHEN lower(category) IN ('data science', 'ai/ml') THEN 'Software'
    WHEN lower(category) IN ('frontend', 'ui/ux design', 'documentation') THEN 'Access/Login'
    WHEN lower(category) IN ('testing', 'project management') THEN 'Hardware'
    ELSE 'Uncategorized' END"""

_BASE = f"""
mreq AS (
  SELECT ticket_id, ticket_content, topic_category, {_TOPIC_CASE} AS category, flag
  FROM service_requests),
pools AS (
  SELECT dev_id, task_description, category, skill, {_POOL_CASE} AS mapped_filed_against, n_issues
  FROM developers),
uniq AS (SELECT DISTINCT * FROM helpdesk_tickets),
docs AS (
  SELECT category, ticket_id, document FROM (
    SELECT category, ticket_id, ticket_content AS document,
           row_number() OVER (PARTITION BY category
                              ORDER BY ticket_id NULLS FIRST, ticket_content NULLS FIRST) AS rn
    FROM mreq WHERE lower(flag) = 'false' AND category IS NOT NULL) WHERE rn = 1),
vw AS (
  SELECT t.ticket, t.requestor, t.RequestorSeniority AS requestor_seniority,
         t.ITOwner AS it_owner, t.FiledAgainst AS filed_against, t.TicketType AS ticket_type,
         t.Severity AS severity, t.Priority AS priority, t.daysOpen AS days_open, d.document
  FROM uniq t JOIN docs d ON lower(t.FiledAgainst) = lower(d.category))"""


def _with(body: str, base: str = _BASE) -> str:
    return f"WITH {base.strip()}\n{body.strip()}\n"


# -- vocabularies and the ticket view ---------------------------------------------------------

PROJECT_TICKETS = """
SELECT ticket, requestor, RequestorSeniority AS requestor_seniority, ITOwner AS it_owner,
       FiledAgainst AS filed_against, TicketType AS ticket_type, Severity AS severity,
       Priority AS priority, daysOpen AS days_open
FROM helpdesk_tickets
"""

MAP_TOPICS = _with("SELECT * FROM mreq", _BASE)
MAP_POOLS = _with("SELECT * FROM pools", _BASE)
UNFLAGGED_REQUESTS = _with("SELECT * FROM mreq WHERE lower(flag) = 'false'", _BASE)
QUEUE_DOCUMENTS = _with("SELECT * FROM docs", _BASE)
BUILD_TICKET_VIEW = _with("SELECT * FROM vw", _BASE)
KEY_RANGE = "SELECT * FROM helpdesk_tickets WHERE ticket BETWEEN 1 AND 1000"
PREVIEW = _with("SELECT * FROM vw ORDER BY ticket LIMIT 10", _BASE)
MAX_KEY = _with("SELECT max(ticket) AS max_ticket, count(*) AS n_tickets FROM vw", _BASE)
TICKET_BATCH_PLAN = _with("""
SELECT batch, batch * 1000 + 1 AS first_ticket, (batch + 1) * 1000 AS last_ticket,
       count(*) AS n_tickets, min(ticket) AS min_ticket, max(ticket) AS max_ticket
FROM (SELECT ticket, CAST(floor((ticket - 1) / 1000) AS BIGINT) AS batch FROM vw WHERE ticket >= 1)
GROUP BY batch
""", _BASE)
EXCLUDE_MATCHED = _with("""
SELECT * FROM vw WHERE ticket NOT IN (SELECT ticket FROM request_automation)
""", _BASE)


# -- reports over the run ---------------------------------------------------------------------


DISTINCT_VALUES = _with("""
SELECT column_name, spelling, n_rows FROM (
  SELECT column_name, spelling, n_rows,
         row_number() OVER (PARTITION BY column_name ORDER BY k NULLS FIRST) AS rn
  FROM (
    SELECT 'FiledAgainst' AS column_name, lower(FiledAgainst) AS k, min(FiledAgainst) AS spelling,
           count(*) AS n_rows FROM uniq GROUP BY 2
    UNION ALL
    SELECT 'TicketType', lower(TicketType), min(TicketType), count(*) FROM uniq GROUP BY 2
    UNION ALL
    SELECT 'category', lower(category), min(category), count(*) FROM developers GROUP BY 2
    UNION ALL
    SELECT 'skill', lower(skill), min(skill), count(*) FROM developers GROUP BY 2))
WHERE rn <= 20
""", _BASE)

DISTINCT_PAIRS = _with("""
SELECT min(category) AS category, min(flag) AS flag, count(*) AS n_rows
FROM mreq GROUP BY lower(category), lower(flag)
""", _BASE)


UNMAPPED_VOCABULARY = _with("""
SELECT source, raw_value, count(*) AS n_rows FROM (
  SELECT 'helpdesk_tickets.FiledAgainst' AS source, FiledAgainst AS raw_value FROM uniq
  WHERE lower(FiledAgainst) NOT IN ('hardware', 'access/login', 'systems', 'software')
     OR FiledAgainst IS NULL
  UNION ALL
  SELECT 'service_requests.topic_category', topic_category FROM mreq WHERE category IS NULL
  UNION ALL
  SELECT 'developers.category', category FROM pools
  WHERE mapped_filed_against = 'Uncategorized')
GROUP BY source, raw_value
""", _BASE)


def all_sql() -> dict[str, str]:
    """Every reference query, keyed by the name of the query it states."""
    from deskroute.plans import feed_oracles, load_oracles
    own = {name.lower(): sql for name, sql in globals().items()
           if name.isupper() and not name.startswith("_") and isinstance(sql, str)}
    return {**own, **feed_oracles.all_sql(), **load_oracles.all_sql()}
