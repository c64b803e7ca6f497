"""Operators that prepare text for language-model training.

Each module holds one operator on documents or embeddings and the job that
applies it to a stored table. Nothing outside this subpackage imports it.
"""
