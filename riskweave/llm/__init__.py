"""Corpus preparation for LLM training: filtering, scoring, deduplication, mixing, tokenization and search.

All operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns and follow these rules:

- Null text is treated as empty. Texts are never truncated, so task memory scales with the longest text.
- Ids may be null or duplicated. Documents are keyed by id and text together: rows that match on both get the same
  result, and rows that share only the id are processed independently. When ordering by id, nulls sort last.
- Other columns may have any name. Functions that add columns or filter rows pass them through, except that an
  output column replaces an input column of the same name. ``score_texts``, ``cluster_near_duplicates``, the functions
  that list findings or matches, and ``search`` return only their documented columns.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""
