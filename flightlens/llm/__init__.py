"""Operators that turn web pages and raw documents into training sequences for language models."""
