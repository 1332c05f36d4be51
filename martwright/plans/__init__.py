"""Jobs that write data: imports, loads, merges, repairs and derived tables."""
