"""Column expressions shared by the operators; all but NFC run inside the JVM."""
