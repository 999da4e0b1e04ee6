"""Operators that prepare text corpora and embeddings for model training.

Every operator takes a DataFrame and column names and returns a DataFrame.
``queries`` applies each of them to a folder of Parquet tables.
"""
