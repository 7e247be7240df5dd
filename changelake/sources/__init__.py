"""Sources and sinks: broker messages, bronze files, raw tables, JDBC and
published (versioned) tables."""
