"""Running streaming jobs: triggers, sinks with exactly-once output, changelog snapshots."""
