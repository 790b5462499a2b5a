"""Column-level building blocks: log-line patterns and field expressions."""

from logmill.functions.fields import (
    clf_time,
    content_size_of,
    endpoint_of,
    host_of,
    method_of,
    protocol_of,
    status_of,
    timestamp_of,
)

__all__ = [
    "clf_time",
    "content_size_of",
    "endpoint_of",
    "host_of",
    "method_of",
    "protocol_of",
    "status_of",
    "timestamp_of",
]
