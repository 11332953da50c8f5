"""Operators that prepare a text corpus for training language models.

A document is a row with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, rows with a null id are excluded, other columns are ignored regardless
of their names, and empty input produces empty output.
"""

from martsmith.session import register_module_by_value

register_module_by_value(__name__)
