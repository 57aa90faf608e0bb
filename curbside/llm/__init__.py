"""Operators that prepare text documents for language-model training, and their jobs."""
