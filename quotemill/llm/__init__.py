"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames. Documents have ``doc_id`` and ``text`` columns; pages
have ``page_id``, ``url`` and ``html``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- every input row, including duplicates, produces one output row, so empty input gives empty output;
- other columns are never read. Operators that add columns pass existing ones through, overwriting
  any that have the same name as an added column.
"""

from quotemill import session

session.register_pickle_by_value(__name__)
session.register_pickle_by_value(session.__name__)
