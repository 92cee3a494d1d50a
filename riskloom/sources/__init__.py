"""Payment sources and result sinks: files, topics and tables."""
