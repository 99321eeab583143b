"""Column expressions shared by the operators. They run in the JVM and are independent of the session time zone."""
