"""The function library, written as JVM column expressions and SQL function bodies.

Java integer arithmetic (32-bit wrap-around) is reproduced in BIGINT with
:func:`wrap32`, so nothing here needs a Python worker.  Each function exists
as a Column builder for the DataFrame API and as a :class:`SqlFunction` that
:mod:`tributary.functions.registry` turns into a named SQL function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


@dataclass(frozen=True)
class SqlFunction:
    """A SQL function definition: typed parameters, return type and a body over the parameter names."""

    params: str
    returns: str
    body: str

    def create_statement(self, name: str) -> str:
        return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({self.params}) "
                f"RETURNS {self.returns} RETURN {self.body}")


def wrap32_sql(expr: str) -> str:
    """SQL for a BIGINT value wrapped to the signed 32-bit range, as Java int arithmetic does."""
    return f"(pmod(({expr}) + {_TWO_31}, {_TWO_32}) - {_TWO_31})"


def wrap32(col: Column) -> Column:
    return F.pmod(col + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)


def string_hash_sql(arg: str, factor: int) -> str:
    """Java ``String.hashCode`` of ``arg`` times ``factor``, wrapped to 32 bits; null for null.

    The string is split into UTF-16 code units (four hex digits each) and
    folded as ``h = 31 * h + unit`` modulo 2^32.
    """
    units = f"transform(regexp_extract_all(hex(encode({arg}, 'UTF-16BE')), '(.{{4}})', 1), u -> CAST(conv(u, 16, 10) AS BIGINT))"
    folded = f"aggregate({units}, 0L, (h, u) -> pmod(h * 31 + u, {_TWO_32}))"
    return f"CAST({wrap32_sql(wrap32_sql(folded) + f' * {int(factor)}')} AS INT)"


def hash_code(factor: int) -> SqlFunction:
    """A string-hash function with its multiplier fixed when it is made."""
    return SqlFunction("s STRING", "INT", string_hash_sql("s", factor))


#: Adds one to a BIGINT; the function the text job loads by name.
increment = SqlFunction("x BIGINT", "BIGINT", "x + 1")


def join_values(a: Column, b: Column, c: Column) -> Column:
    """``'a and b and c'`` with each null printed as ``null``."""
    parts = [F.coalesce(x.cast("string"), F.lit("null")) for x in (a, b, c)]
    return F.concat(parts[0], F.lit(" and "), parts[1], F.lit(" and "), parts[2])


def append_product(s: Column, *factors: Column) -> Column:
    """``s`` (or ``null``) followed by the 32-bit wrapped product of the factors; null if a factor is null."""
    product: Column = F.lit(1).cast("bigint")
    for factor in factors:
        product = wrap32(product * factor.cast("bigint"))
    any_null = F.lit(False)
    for factor in factors:
        any_null = any_null | factor.isNull()
    return F.when(~any_null, F.concat(F.coalesce(s, F.lit("null")), product.cast("string")))


def overloaded(s: Column, *ints: Column) -> Column:
    """One name, two forms: with integers, how many were passed; with the string alone, the string."""
    if ints:
        return F.size(F.array(*[i.cast("int") for i in ints])).cast("int")
    return s


def render_array(arr: Column) -> Column:
    """``[e1, e2]`` with null elements as ``null``; a null array gives ``null``."""
    inner = F.array_join(F.transform(arr, lambda x: x.cast("string")), ", ", "null")
    return F.when(arr.isNull(), F.lit("null")).otherwise(F.concat(F.lit("["), inner, F.lit("]")))


def arrays_to_string(ints: Column, strings: Column) -> Column:
    """``render(ints) + ' and ' + render(strings)``."""
    return F.concat(render_array(ints), F.lit(" and "), render_array(strings))
