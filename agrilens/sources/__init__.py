"""Sources and sinks: source tables, landed response files, stored tables."""
