"""A schemaless table with user-defined keys, supporting update expressions, secondary indexes and key queries."""
