"""Column expressions for time, text and money. All of them stay inside generated JVM code."""
