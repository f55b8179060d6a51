"""Sources and sinks: typed table scans, envelope streams and table writers."""
