"""Text preparation for LLM training: filtering, deduplication, tokenization and archives.

Document operators read only the `doc_id` (integer) and `text` columns. Scoring and metric
operators return `doc_id` plus their output columns; filtering and redaction operators preserve
the input schema. In both cases, other input columns cannot collide with an operator's columns.
"""
