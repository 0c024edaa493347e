"""Operators for building language-model training data from a corpus of documents."""
