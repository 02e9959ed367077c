"""Column expressions for scoring, time bucketing, JSON parsing and result formatting."""
