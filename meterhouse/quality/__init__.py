"""Data quality: validation rules, and profiling for unvalidated tables."""
