"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with the columns `doc_id` and `text`. Every row is a document, even if its
id is null or duplicated, and null text is treated as empty. An operator that adds columns
overwrites existing columns of the same name and ignores all other columns.

Nothing else in the library depends on this package.
"""

from moodtape.cluster import register_module_by_value

register_module_by_value(__name__)
