"""Training-corpus preparation: deduplication, filtering, scoring and mixing of text.

Nothing outside this subpackage imports it.
"""
