"""Data sources and sinks: raw tables, file deliveries, lookups and persisted tables."""
