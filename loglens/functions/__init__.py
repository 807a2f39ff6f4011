"""Column expressions: log fields, JVM-style text splitting, lenient numbers."""
