"""Sources: warehouse tables, log files and streams, plain-text dumps, JDBC."""
