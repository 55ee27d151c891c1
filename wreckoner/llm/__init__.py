"""Operators that turn a corpus of raw text into training data for language models.

A documents table requires an integer ``doc_id`` column and a ``text`` column. Some operators also
require ``lang``, ``source`` and ``n_chars``. Extra columns may have any name. Operators that add
columns overwrite existing columns of the same name. Nothing else in the library depends on this
package.
"""
