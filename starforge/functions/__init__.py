"""Column expressions for text, numbers, dates and match results. All of them run in the JVM."""
