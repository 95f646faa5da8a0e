"""Operators that prepare a text corpus for language-model training.

Extraction: ``html_text``. Filtering: ``quality_classifier``, ``quality_rules``. Deduplication: ``line_dedup``,
``near_dedup``, ``embedding_dedup``. Tokenisation: ``sentence_pieces``, ``token_files``, ``packing``.
Data layout: ``sharding``. Mining: ``collocations``, ``hard_negatives``. Fine-tuning: ``chats``.
``queries`` runs each operator on a directory of tables. The remaining modules are shared utilities.
"""
