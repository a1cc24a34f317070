"""Column expressions for text, dates, money and bands. All run natively in the JVM."""
