"""Column expressions shared by the jobs (JVM-side, no Python in the hot path)."""
