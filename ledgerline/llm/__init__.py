"""Corpus operators for preparing language-model training data.

Each module holds one operator over DataFrames of documents, vectors or web
pages: fingerprints, language identification, language-model scoring, exact
and near-duplicate removal, spelling variants, ranked search, source mixing,
quality selection, near-duplicate vectors, web archives, sequence packing and
token files.  ``jobs`` applies them to stored tables.
"""
