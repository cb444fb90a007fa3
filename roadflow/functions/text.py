"""String expressions with the exact semantics the pipeline needs.

Spark's ``trim`` removes only spaces and ``initcap`` capitalises after spaces
only, so edge stripping and title-casing are written with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the ASCII separators 0x1C-0x1F that Python's
# str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

_MAX_LEN = 1 << 30


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of each maximal run of letters, lower-case the rest.

    'ASHBY AND MARLOW' becomes 'Ashby And Marlow' and 'stoke-on-trent'
    becomes 'Stoke-On-Trent'.  Non-letters are kept as they are.
    """
    tokens = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, _MAX_LEN))),
        ).otherwise(t),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
