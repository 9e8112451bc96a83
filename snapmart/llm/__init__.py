"""Text-corpus operators: filtering, deduplication, scoring and mixing of documents."""
