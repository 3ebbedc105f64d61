"""Sources and sinks: stored tables, landed CSV text, JDBC."""
