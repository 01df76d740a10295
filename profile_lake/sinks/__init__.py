"""Sinks: the partitioned profile tables, JDBC tables and previews."""
