"""Study pipeline jobs. Each takes paths, writes outputs for downstream jobs, and returns its DataFrames by name."""
