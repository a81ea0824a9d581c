"""Operators that prepare web text, chats and documents as language-model training data.

Each module holds one operator with a general interface; ``queries`` applies them to
a folder of Parquet tables. Operators take and return DataFrames, keep a document's
identity in an id column, and never gather an unbounded group in one task.
"""
