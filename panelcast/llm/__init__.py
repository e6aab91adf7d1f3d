"""Operators that turn raw text and web pages into training data for language models.

Each operator is a DataFrame transformation; ``queries`` applies them to stored tables.
"""
