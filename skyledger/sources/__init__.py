"""Data sources and sinks: input folders, the store, the landing zone and the web services."""
