"""Input schemas, readers and writers for the data formats used by the jobs."""
