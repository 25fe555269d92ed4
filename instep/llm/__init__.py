"""Operators that prepare a corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. Nothing else in the library imports this package.
"""

from instep.runtime import ship_module_to_executors

ship_module_to_executors(__name__)
