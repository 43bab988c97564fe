"""Text corpus preparation for language-model training: extraction, filtering, deduplication, packing and sharding.

Unless documented otherwise, operators take documents with ``doc_id`` and ``text`` columns and follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- A row without an ID gets a surrogate ID above 2**62, derived from its text, so it sorts after the other rows.
- Per-document results have one row per input row, and duplicate rows get identical results.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect processing, regardless of their names. When an operator adds a column,
  it overwrites any input column with the same name.

Nothing else in the library depends on this subpackage.
"""
