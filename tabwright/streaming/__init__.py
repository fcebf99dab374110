"""File-source streaming queries that resume from checkpoints with exactly-once semantics."""
