"""Operators that prepare text for training language models, one module each.

``quality_rules``, ``language_id``, ``toxicity``, ``near_duplicates``, ``source_mixing``,
``token_attribution``, ``substring_dedup``, ``decontamination``, ``page_text`` and
``quality_classifier``. Each module holds the operator, which takes and returns
DataFrames, and a job that applies it to a whole table.
"""
