"""Vocabulary mapping and projection of the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.vocab import pool_of, queue_of_topic

# Ticket export column -> snake-case view column.
TICKET_RENAMES = {
    "ticket": "ticket",
    "requestor": "requestor",
    "RequestorSeniority": "requestor_seniority",
    "ITOwner": "it_owner",
    "FiledAgainst": "filed_against",
    "TicketType": "ticket_type",
    "Severity": "severity",
    "Priority": "priority",
    "daysOpen": "days_open",
}


def project_tickets(tickets: DataFrame) -> DataFrame:
    """Rename the ticket export's columns to snake case and drop `Satisfaction`."""
    return tickets.select([F.col(src).alias(dst) for src, dst in TICKET_RENAMES.items()])


def map_topics(requests: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Add `category`: the queue of each request's topic; unknown, padded and null topics give null."""
    cols = [c for c in requests.columns if c != "category"]
    out = requests.select(*cols, queue_of_topic(F.col("topic_category"), mapping).alias("category"))
    order = ["ticket_id", "ticket_content", "topic_category", "category", "flag"]
    return out.select(*[c for c in order if c in out.columns],
                      *[c for c in out.columns if c not in order])


def map_pools(developers: DataFrame, mapping: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Add `mapped_filed_against`: the pool of each developer's category, else 'Uncategorized'."""
    return developers.select(
        "dev_id", "task_description", "category", "skill",
        pool_of(F.col("category"), mapping).alias("mapped_filed_against"), "n_issues",
    )


def open_request(flag_col: str = "flag"):
    """Condition: the request is still open for matching (its flag is 'false' in any letter case)."""
    return F.lower(F.col(flag_col)) == F.lit("false")


def unflagged_requests(mapped_requests: DataFrame) -> DataFrame:
    """Keep the requests still open for matching; null, padded and other flags are dropped."""
    return mapped_requests.where(open_request())
