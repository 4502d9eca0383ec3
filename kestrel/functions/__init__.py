"""Column-expression helpers that stay inside Spark's JVM (no Python per row)."""
