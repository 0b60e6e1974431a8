"""Preparing text corpora for language-model training.

Every operator takes DataFrames of documents (``doc_id``, ``text``) and works on whole
texts: tokenization, duplicate and near-duplicate removal, packing, personal data,
language and quality models, exact vector search and web archives.  A null text counts as
an empty one, other columns of the input may be absent, null or extra, and an empty table
gives an empty result.
"""
