"""Column expressions. All are made of built-in functions, so none of them leaves the JVM."""
