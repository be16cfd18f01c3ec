"""Preparing text corpora for language-model training, at cluster scale.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``source``), vectors or web pages; :mod:`marquee.llm.queries` applies
them to a folder of tables. Nothing outside this package imports it.
"""
