"""vitrina: Spark jobs for an online shop's catalog, carts, orders and customers.

Every operator takes whole DataFrames (tables, request logs, command logs) and
returns DataFrames, so one call answers every request or applies every command
in a log at once.  Writes never touch their inputs: a job computes the next
table state and writes it to a new folder.
"""

__all__ = ["session", "schemas"]
