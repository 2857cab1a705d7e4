"""Prepare language model training data from documents, web pages, dialogues and embeddings.

Every operator takes DataFrames, reads only its documented columns and ignores all others, regardless of their names.
Empty input produces an empty result. Each document must fit in a task's memory, but groups of documents need not.
Nothing else in the library depends on this package.
"""
