"""Column expressions and SQL fragments. All of them are evaluated in the JVM."""
