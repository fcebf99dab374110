"""Learning curves across the boosted-tree workloads."""
