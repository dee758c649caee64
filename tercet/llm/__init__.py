"""Operators that turn a raw corpus into training data: filtering, deduplication, search, mixing and tokenisation.

Nothing else in the library imports this subpackage.
"""

from tercet.operators.frames import register_pickle_by_value

register_pickle_by_value(__name__)
