"""Sources and sinks: stored tables, the raw feed, quote documents and pages, watchlists, the table store."""
