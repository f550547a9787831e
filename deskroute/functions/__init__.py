"""Column expressions and the fixed vocabularies of the routing workload."""

from deskroute.functions.keys import (
    batch_number,
    collated_equals,
    fold_case,
    normalize_key,
    round_robin_slot,
    stamp_time,
)
from deskroute.functions.vocab import (
    CATEGORY_POOLS,
    QUEUES,
    REASON_CATEGORY,
    REASON_PARTIAL,
    REASON_POOL,
    REASON_SKILL,
    TOPIC_QUEUES,
    UNCATEGORIZED,
    pool_of,
    queue_of_topic,
)

__all__ = [
    "CATEGORY_POOLS",
    "QUEUES",
    "REASON_CATEGORY",
    "REASON_PARTIAL",
    "REASON_POOL",
    "REASON_SKILL",
    "TOPIC_QUEUES",
    "UNCATEGORIZED",
    "batch_number",
    "collated_equals",
    "fold_case",
    "normalize_key",
    "pool_of",
    "queue_of_topic",
    "round_robin_slot",
    "stamp_time",
]
