"""Detect and redact PII, using strict patterns for unambiguous matches and boosted trees for ambiguous ones."""
