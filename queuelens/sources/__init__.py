"""Declared schemas, log readers and exactly-once sinks."""

from queuelens.sources.logs import read_log_stream, read_requests, read_stream, read_table, table_path
from queuelens.sources.sinks import write_replies, write_stream, write_table

__all__ = [
    "read_log_stream",
    "read_requests",
    "read_stream",
    "read_table",
    "table_path",
    "write_replies",
    "write_stream",
    "write_table",
]
