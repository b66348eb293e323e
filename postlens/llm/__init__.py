"""Operators that turn web text into training data for language models.

They score, deduplicate, tokenise and pack documents, search embeddings, and handle web archives,
licence notices and URL rules. Nothing else in postlens depends on this package.

Invalid UTF-8 bytes in text and URLs are treated as U+FFFD. Filters return such rows unchanged,
and archive payloads are preserved byte for byte.
"""
