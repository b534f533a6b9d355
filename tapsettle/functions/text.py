"""Fixed-width text helpers, as column expressions.

The printed files follow the rules of the settlement package they replace:
a NULL field vanishes from a line together with its padding, pads cut
over-long text, and numbers print without trailing fractional zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Width of a printed report line, used to centre titles.
REPORT_WIDTH = 80


def join_fields(*parts: Column | str) -> Column:
    """Concatenate parts, dropping NULL ones (a NULL field prints nothing)."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("", *cols)


def right_pad(col: Column, width: int) -> Column:
    """``R(x, n)``: pad with spaces on the right, or cut, to ``width``; NULL stays NULL."""
    return F.rpad(col.cast("string"), width, " ")


def left_pad(col: Column, width: int) -> Column:
    """``L(x, n)``: pad with spaces on the left, or cut, to ``width``; NULL stays NULL."""
    return F.lpad(col.cast("string"), width, " ")


def zero_pad(col: Column, width: int) -> Column:
    """``Z(x, n)``: pad with zeros on the left, or cut, to ``width``."""
    return F.lpad(col.cast("string"), width, "0")


def uncut(col: Column, width: int) -> Column:
    """``col`` as text; stops the job if it is longer than ``width``."""
    text = col.cast("string")
    return F.when(text.isNull() | (F.length(text) <= width), text).otherwise(
        F.raise_error(F.concat(text, F.lit(f" does not fit into {width} characters"))).cast("string")
    )


def number_text(col: Column) -> Column:
    """Decimal text without trailing fractional zeros or a leading zero.

    ``12.50`` prints ``12.5``, ``100.00`` prints ``100`` and ``0.50`` prints
    ``.5``, the way the bank file and report have always shown amounts.
    """
    text = col.cast("string")
    trimmed = F.when(
        text.contains("."), F.regexp_replace(text, r"\.?0+$", "")
    ).otherwise(text)
    trimmed = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
    return F.regexp_replace(trimmed, r"^(-?)0\.", "$1.")


def branch_code(bsb: Column, compat: bool = True) -> Column:
    """Branch code as printed: first three characters, a dash, then three more.

    The established files print characters 3-5 after the dash (``062001``
    becomes ``062-200``); ``compat=False`` prints characters 4-6 instead.
    """
    second = F.substring(bsb, 3, 3) if compat else F.substring(bsb, 4, 3)
    return join_fields(F.substring(bsb, 1, 3), "-", second)


def centred(text: str, width: int = REPORT_WIDTH) -> str:
    """A title with ``floor((width - len) / 2)`` spaces on each side."""
    pad = " " * ((width - len(text)) // 2)
    return f"{pad}{text}{pad}"
