"""Spark data source for web archives (WARC, ISO 28500) and a deduplicating page archiver."""

from tickloom.llm.warc.archive import archive_pages
from tickloom.llm.warc.source import WarcSource, read_warc, register_warc

__all__ = ["WarcSource", "archive_pages", "read_warc", "register_warc"]
