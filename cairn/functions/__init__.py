"""Column expressions used across jobs; all JVM-side except the HTML entity decoder."""
