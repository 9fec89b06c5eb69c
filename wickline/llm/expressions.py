"""Column expressions that the text operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once.

    An expression that a lambda mentions is otherwise computed again for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every prefix of an array folded by an associative ``combine``, in log2(size) passes."""

    def widen(folded: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return F.transform(
            folded,
            lambda own, at: F.when(at < reach, own).otherwise(
                combine(folded[at - reach], own)
            ),
        )

    def fold(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, widen)

    return let(values, fold)


def row_as_struct(rows: DataFrame) -> Column:
    """All columns as one struct, in which they cannot clash with an operator's working columns."""
    return F.struct(rows["*"])
