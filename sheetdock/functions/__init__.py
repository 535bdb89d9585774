"""Column expressions. They take column names and run inside the JVM."""
