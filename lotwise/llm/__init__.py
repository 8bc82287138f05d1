"""Text-corpus operators: deduplication, language, personal data, tokens, mixing and vectors."""
