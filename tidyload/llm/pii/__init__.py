"""Detect and redact personally identifiable information (PII) and secrets.

Spans matched by strict patterns with checksums are always redacted. Loose patterns generate many
more candidates, which may overlap. Boosted trees score candidates on format and context, scores are
calibrated per PII kind on held-out examples, and high-probability spans are also redacted.

Person names are detected only when preceded by a title, salutation or field label.
"""
