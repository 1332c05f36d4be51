"""Data sources and sinks: CSV deliveries, warehouse folders and scratch tables."""
