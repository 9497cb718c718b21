"""Column expressions shared by the jobs. All run inside the JVM."""
