"""Transformations that prepare raw documents as training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Transformations that add columns overwrite
input columns of the same name; those that filter or rewrite documents preserve the input columns.
Nothing else in Starloom depends on this package.
"""
