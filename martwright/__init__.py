"""Build, validate and query a dimensional sales warehouse with PySpark."""
