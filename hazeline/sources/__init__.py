"""Sources and sinks: crawled CSV lines, fetched pages, CSV folders, databases and tables."""
