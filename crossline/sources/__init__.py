"""I/O for input tables, payloads, CSV files, snapshots and the quote provider."""
