"""Sources and sinks: declared-schema table scans, JSON command logs, JDBC ranges, table writes."""

from vitrina.sources.commands import read_command_json, read_commands, read_feed_json, read_json_log
from vitrina.sources.tables import Shop, read_table, read_tables, write_tables
from vitrina.sources.writes import export_documents, write_new

__all__ = [
    "Shop", "read_table", "read_tables", "write_tables", "write_new", "export_documents",
    "read_json_log", "read_command_json", "read_feed_json", "read_commands",
]
