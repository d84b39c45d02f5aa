"""Sources and sinks: archive lines, the JSON parse, count files, tweet tables."""
