"""Read-only business reports on a loaded warehouse."""
