"""Row selection that keeps expensive column expressions computed once.

The optimizer pushes a filter below the projection it follows and rewrites
the filter in terms of the projection's expressions. When a column comes from
parsing a JSON text, that copies the parse into the filter, once per
reference, so each row is parsed several times. :func:`keep_where` filters
and projects in a single generator step over columns computed beneath it,
which the optimizer neither splits nor rewrites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    ``condition`` and ``columns`` should refer to columns of ``df`` (such as a
    parsed variant computed in the projection that produced ``df``).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def derive(df: DataFrame, columns: list[Column | str]) -> DataFrame:
    """``df`` projected to ``columns`` in a generator step.

    Filters written later on these columns stop above this step instead of
    being rewritten into the expressions beneath it, so a column derived from
    a parsed payload is computed once per row however it is used downstream.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.array(F.struct(*cols))))
