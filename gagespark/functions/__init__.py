"""Column expressions for test log fields. All of them run natively in the JVM."""
