"""Column expressions for parsing and formatting numbers, timestamps and JSON. All run in the JVM."""
