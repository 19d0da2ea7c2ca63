"""Sources and sinks: stored tables, the event log, JDBC and the enriched store."""
