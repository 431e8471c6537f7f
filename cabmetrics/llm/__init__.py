"""Operators that prepare text corpora and embeddings for language-model training.

Tokenising, packing, near-duplicate and repeated-passage removal, toxicity grades, licence
notices and personal data. Every operator takes and returns DataFrames, reads only the id and
content columns it is told to, and ignores all other columns, whatever their names.
"""
