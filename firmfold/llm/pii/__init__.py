"""PII redaction: regexes generate candidate spans, and boosted trees select which to redact."""
