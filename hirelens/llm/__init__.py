"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Reporting operators
return ``doc_id`` plus their result columns; filtering operators preserve the input schema. Extra
columns, regardless of name, never affect the results. No other part of the library imports this
package.
"""
