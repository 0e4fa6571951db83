"""Composite reports built from the operators: chart payloads, map exports
and the bilingual report."""
