"""Column expressions. Everything here runs in the JVM and needs no shuffle."""
