"""Turn raw feed text into typed values.

Feed values arrive as text.  Missing values are spelled several ways, and a
number that cannot be read must stop the load rather than silently become
null.  Both rules are column expressions evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import NULL_TOKENS


def null_if_token(text: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null for null text or any of the missing-value tokens; other text unchanged."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(~text.isin(*tokens), text)


def strict_cast(text: Column | str, data_type: T.DataType, label: str) -> Column:
    """Cast text to ``data_type``, failing the job on text that does not parse.

    Null stays null.  Decimal targets round half away from zero, so ``12.5``
    becomes 13 and ``-12.5`` becomes -13.  The check does not depend on the
    session's ANSI setting.
    """
    text = F.col(text) if isinstance(text, str) else text
    cast = text.try_cast(data_type)
    return F.when(
        text.isNotNull() & cast.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {label} as {data_type.simpleString()}: "), text)),
    ).otherwise(cast)


def case_folded(text: Column) -> Column:
    """Text in which letters that differ only in case are equal, also where their number differs (``ß``, ``SS``).

    The capital sigma is replaced first, since its lower case depends on where it stands in a word.
    The dotless ``ı`` counts as an ``i``.
    """
    return F.lower(F.translate(F.upper(text), "Σ", "σ"))
