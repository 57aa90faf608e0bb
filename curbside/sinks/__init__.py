"""Outputs: typed tables, checked appends, surrogate ids, row counts and JDBC export."""
