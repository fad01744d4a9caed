"""Sources and sinks: the report tables, the raw text feed and CSV delivery."""
