"""Multi-step jobs that write tables: builds, loads, merges and restatements."""
