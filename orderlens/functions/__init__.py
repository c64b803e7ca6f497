"""Column expressions shared by the analyses: calendar buckets, exact durations,
exact half-away-from-zero rounding of ratios, and Unicode text folding."""
