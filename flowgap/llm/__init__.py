"""Operators that prepare text and embedding corpora for model training.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions
and the job that runs it over a stored table. The tables are ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding).
"""
