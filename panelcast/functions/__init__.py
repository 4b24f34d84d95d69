"""Column expressions used by the panel operators; all run inside the JVM."""
