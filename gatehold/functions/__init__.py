"""Column expressions. Each takes column names and is evaluated by Spark inside the JVM."""
