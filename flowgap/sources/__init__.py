"""Sources and sinks: stored tables, capture files, archives, CSV exports."""
