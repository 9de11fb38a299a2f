"""Column expressions. They all run inside the JVM."""
