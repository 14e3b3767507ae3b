"""Apply corrections and newer snapshots to stored tables."""
