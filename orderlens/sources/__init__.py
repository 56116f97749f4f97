"""Sources and sinks: typed table reads, JDBC, SQL text and the hand-off to a local client."""
