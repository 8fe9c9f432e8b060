"""Operators that turn a crawled text corpus into language-model training data."""
