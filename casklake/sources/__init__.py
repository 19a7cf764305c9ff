"""Read source files and persist tables on shared storage."""
