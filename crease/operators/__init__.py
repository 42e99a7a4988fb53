"""DataFrame operators: validation, flattening, merges, geo lookup, quality checks,
ordered scans and sketches."""
