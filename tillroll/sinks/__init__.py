"""Table writers: stage tables, partitioned parts, partial republish and dated bundles."""
