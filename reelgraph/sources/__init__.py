"""Sources and sinks: raw dumps, CSV text, reports and stored tables."""
