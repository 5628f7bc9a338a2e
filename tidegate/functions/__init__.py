"""Column expressions for timestamps, comma-separated text and JSON. All of them run in the JVM."""
