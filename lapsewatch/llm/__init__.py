"""Operators for preparing language-model training data at corpus scale.

Every operator is a function of a documents (or embeddings) DataFrame; each
module also holds the job that applies it to a data folder. Nothing outside
this package imports it.
"""
