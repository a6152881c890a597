"""Column-level building blocks: cleaning expressions and rule predicates."""
