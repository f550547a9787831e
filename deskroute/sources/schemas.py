"""Declared schemas and length limits of the routing tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKETS = _schema(
    ("ticket", L), ("requestor", S), ("RequestorSeniority", S), ("ITOwner", S),
    ("FiledAgainst", S), ("TicketType", S), ("Severity", S), ("Priority", S),
    ("daysOpen", I), ("Satisfaction", S),
)

REQUESTS = _schema(("ticket_id", L), ("ticket_content", S), ("topic_category", S), ("flag", S))

DEVELOPERS = _schema(
    ("dev_id", L), ("task_description", S), ("category", S), ("skill", S), ("n_issues", I),
)

ASSIGNMENTS = _schema(
    ("ticket", L), ("requestor", S), ("filed_against", S), ("ticket_type", S), ("priority", S),
    ("severity", S), ("days_open", I), ("dev_id", L), ("task_description", S), ("category", S),
    ("skill", S), ("n_issues", I), ("document", S), ("status", S),
)

CHANGES = _schema(
    ("change_id", L), ("ticket", L), ("op", S), ("status", S), ("dev_id", L), ("changed_at", TS),
)

AUDIT_LOG = _schema(
    ("log_id", L), ("ticket", L), ("action_type", S), ("action_time", TS), ("old_status", S),
    ("new_status", S),
)

# Log rows keyed by the change that produced them, before log ids are given.
TABLES = {
    "helpdesk_tickets": TICKETS,
    "service_requests": REQUESTS,
    "developers": DEVELOPERS,
    "request_automation": ASSIGNMENTS,
    "assignment_changes": CHANGES,
    "assignment_log": AUDIT_LOG,
}

# Declared maximum lengths in Unicode code points.
TICKET_LIMITS = {
    "requestor": 100, "RequestorSeniority": 50, "ITOwner": 100, "FiledAgainst": 100,
    "TicketType": 100, "Severity": 50, "Priority": 50, "Satisfaction": 50,
}
REQUEST_LIMITS = {"topic_category": 100, "flag": 5}
DEVELOPER_LIMITS = {"task_description": 255, "category": 100, "skill": 100}

# Declared column defaults, used when an input omits the column.
REQUEST_DEFAULTS = {"flag": "false"}
DEVELOPER_DEFAULTS = {"n_issues": 0}
