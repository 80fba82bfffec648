"""Column-level building blocks (pure expressions, no actions)."""

from portlens.functions.columns import (
    HISTOGRAM_EDGES,
    PACKET_SPLITS,
    basket,
    bucketize,
    in_order_subset,
    normalized_country,
    session_day,
)

__all__ = [
    "HISTOGRAM_EDGES",
    "PACKET_SPLITS",
    "basket",
    "bucketize",
    "in_order_subset",
    "normalized_country",
    "session_day",
]
