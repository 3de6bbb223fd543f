"""Text corpus preprocessing for language model training.

Operators take DataFrames of either documents (an integer ``doc_id`` and a ``text`` column) or web
captures. They read only the columns they reference, so extra columns are allowed. Operators that
return documents pass all columns through unchanged. `podium.llm.queries` runs each operator on a
directory of tables. Nothing else in the library depends on this package.
"""
