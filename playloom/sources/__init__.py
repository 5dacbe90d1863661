"""Sources and sinks: table scans, raw landing, CSV hand-off and remote fetches."""
