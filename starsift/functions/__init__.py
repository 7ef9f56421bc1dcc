"""Column expressions for dates, text, topic labels and PII redaction."""
