"""Operators that prepare a text corpus for training language models.

Each module defines one operator, followed by a query that applies it to the tables in a data
directory. See ``corpus`` for the conventions shared by all document operators.
"""

from frostline.session import register_module_by_value

register_module_by_value(__name__)
