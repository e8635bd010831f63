"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and storage.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and ignore all
others, regardless of name. The rest of the library does not depend on this package.
"""
