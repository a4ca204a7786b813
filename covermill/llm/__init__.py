"""Preprocessing of text, chat logs, web pages and embeddings for language model training.

Nothing else in covermill depends on this package. Its README describes each operator.
"""
