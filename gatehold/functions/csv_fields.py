"""Column expression for splitting a CSV line into fields.

Spark's CSV reader skips blank lines and pads short ones, so it can neither account for every input
line nor distinguish a missing field from an empty one. This expression parses the raw line instead.

Commas delimit fields except inside double quotes. A field is quoted only if its first character is
a quote. Within it, a doubled quote is an escaped quote, and an unclosed quote extends to the end of
the line. Whitespace is preserved, and backslashes are treated as literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_TEXT})?[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def split_fields(line: str, n_fields: int) -> Column:
    """Split a line into an array starting with its first ``n_fields`` fields, or all if fewer.

    Most lines contain no quotes and use a plain split as a fast path.
    """
    quoted, suffix = (
        f"regexp_extract(field, r'{_QUOTED_FIELD}', {group})" for group in (1, 2)
    )
    unquoted = f"""concat(replace({quoted}, '""', '"'), {suffix})"""
    return expr(f"""IF(contains({line}, '"'),
               transform(regexp_extract_all(concat(',', {line}), r'{_COMMA_AND_FIELD}', 1),
                         field -> IF(startswith(field, '"'), {unquoted}, field)),
               split({line}, ',', {n_fields + 1}))""")
