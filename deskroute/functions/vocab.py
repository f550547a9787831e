"""Fixed vocabularies: queue names, topic and category mappings, match reasons.

Comparisons against these lists ignore letter case but not spaces, so a padded value such as
'Storage ' maps to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four support queues, spelled as they are emitted.
QUEUES = ("Hardware", "Access/Login", "Systems", "Software")

# Request topic -> queue.
TOPIC_QUEUES = {
    "Hardware": "Hardware",
    "Access": "Access/Login",
    "Miscellaneous": "Systems",
    "HR Support": "Systems",
    "Purchase": "Systems",
    "Administrative rights": "Access/Login",
    "Storage": "Systems",
    "Internal Project": "Software",
}

# Developer category -> pool (the queue whose tickets the developer serves).
CATEGORY_POOLS = {
    "Systems": ("backend", "cloud", "deployment", "devops", "database", "database administration"),
    "Software": ("data science", "ai/ml"),
    "Access/Login": ("frontend", "ui/ux design", "documentation"),
    "Hardware": ("testing", "project management"),
}

# Pool of a developer whose category is in no list above.
UNCATEGORIZED = "Uncategorized"

# Match reasons, exactly as emitted.
REASON_CATEGORY = "FiledAgainst matches Category"
REASON_SKILL = "TicketType matches Skill"
REASON_PARTIAL = "Partial/Other match"
REASON_POOL = "FiledAgainst matches mapped_filed_against"


def queue_of_topic(topic: Column, mapping: dict[str, str] | None = None) -> Column:
    """Queue of a request topic, compared ignoring case; an unknown or null topic gives null."""
    mapping = TOPIC_QUEUES if mapping is None else mapping
    folded = F.lower(topic)
    out = None
    for source, queue in mapping.items():
        cond = folded == F.lit(source.lower())
        out = F.when(cond, F.lit(queue)) if out is None else out.when(cond, F.lit(queue))
    return out


def pool_of(category: Column, mapping: dict[str, tuple[str, ...]] | None = None) -> Column:
    """Pool of a developer category, compared ignoring case; anything else is 'Uncategorized'."""
    mapping = CATEGORY_POOLS if mapping is None else mapping
    folded = F.lower(category)
    out = None
    for pool, categories in mapping.items():
        cond = folded.isin([c.lower() for c in categories])
        out = F.when(cond, F.lit(pool)) if out is None else out.when(cond, F.lit(pool))
    return out.otherwise(F.lit(UNCATEGORIZED))
