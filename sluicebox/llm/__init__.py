"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Unless documented otherwise, each operator:

- reads only its documented columns, so extra columns may have any name;
- returns one row per input row, labeled with its ``doc_id``, which may be null or duplicated;
- treats null text as empty and never truncates text;
- returns empty output for empty input.
"""
