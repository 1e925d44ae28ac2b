"""Preparation of text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id, text, ...``)
or a pages table (``page_id, url, html``), and the registered job that applies
it to the whole table. Nothing outside this subpackage depends on it.
"""
