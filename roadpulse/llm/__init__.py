"""Corpus preprocessing for language-model training: scoring, filtering, deduplication, mixing and tokenization.

A corpus is any DataFrame with an integer ``doc_id`` column and a ``text`` column. Both may contain duplicates or
nulls, and additional columns may have any name. Nothing else in the library depends on this subpackage.
"""

from roadpulse.session import register_module_by_value

register_module_by_value(__name__)
