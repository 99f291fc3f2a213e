"""Declared feed schemas and their batch and stream readers."""

from strata.sources.feeds import (
    check_schema,
    feed_path,
    read_declared,
    read_feed,
    read_stream_declared,
)
from strata.sources.schemas import FEEDS

__all__ = [
    "FEEDS",
    "check_schema",
    "feed_path",
    "read_declared",
    "read_feed",
    "read_stream_declared",
]
