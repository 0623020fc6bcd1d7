"""Column expressions shared by the parsers and jobs (all JVM-side except GCD)."""
