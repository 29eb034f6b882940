"""DataFrame-to-DataFrame transformations.

A *corpus* has the columns ``passage_id`` (unique), ``text`` and ``author``. The ``author`` column
may have any atomic type, and is null where the author is unknown.
"""
