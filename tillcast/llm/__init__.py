"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They read only the
columns they name, so other columns may have any name. Nothing else in the library imports this
package.
"""
