"""Generic building blocks: shared per-order relations, foreign-key audits and
deterministic ranking helpers."""
