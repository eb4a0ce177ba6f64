"""Operators that turn a crawl of documents, pages and conversations into language-model training data."""
