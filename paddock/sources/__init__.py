"""Raw feeds: their specs, the two delivery layouts and raw catalog tables."""

from paddock.sources.feeds import DIMENSIONS, FACTS, FEEDS, Feed, to_processed
from paddock.sources.layouts import DatedFolders, FeedTables, register_raw_tables

__all__ = ["DIMENSIONS", "FACTS", "FEEDS", "Feed", "to_processed", "DatedFolders", "FeedTables",
           ]
