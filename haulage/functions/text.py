"""Rendering values as text, the way the keyed wide-column tables store them.

Rules, by type:

* integers: plain digits, ``-`` for negatives;
* decimals: their declared scale (``2515.90``);
* doubles: the shortest decimal text that reads back to the same double, in
  plain notation with at least one fraction digit (``0.0003``, ``1.0``);
  ``NaN`` as ``NaN``;
* timestamps: ``yyyy-MM-dd HH:mm:ss`` plus ``.`` and the fraction's digits
  without trailing zeros when the fraction is non-zero;
* strings unchanged; null stays null.

All of it is built from native expressions, so rendering a wide table stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def double_text(x: Column) -> Column:
    """Shortest round-trip text of a double, in plain notation.

    Spark renders doubles below 1e-3 or from 1e7 in scientific notation
    (``3.0E-4``, ``1.23456789E7``); those are rewritten by moving the decimal
    point of the mantissa's digits.
    """
    text = x.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    e = F.substring_index(text, "E", -1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.translate(mantissa, "-.", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1),
                     F.regexp_replace(digits, "0+$", ""))
    split = F.concat(sign, F.substring(digits, F.lit(1), e + 1), F.lit("."),
                     F.substring(digits, e + 2, F.length(digits)))
    padded = F.concat(sign, digits, F.repeat(F.lit("0"), e + 1 - F.length(digits)), F.lit(".0"))
    return (F.when(~text.contains("E"), text)
            .when(e < 0, small)
            .when(F.length(digits) > e + 1, split)
            .otherwise(padded))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double_text_sql(x: str) -> str:
    """``double_text`` as one SQL expression over the SQL expression ``x``.

    Building the expression from text costs one parse in the JVM instead of
    many small calls, which matters for wide tables rendered repeatedly.
    """
    text = f"CAST({x} AS STRING)"
    mantissa = f"substring_index({text}, 'E', 1)"
    e = f"CAST(substring_index({text}, 'E', -1) AS INT)"
    sign = f"CASE WHEN startswith({mantissa}, '-') THEN '-' ELSE '' END"
    digits = f"translate({mantissa}, '-.', '')"
    small = f"concat({sign}, '0.', repeat('0', -{e} - 1), regexp_replace({digits}, '0+$', ''))"
    split = (f"concat({sign}, substring({digits}, 1, {e} + 1), '.', "
             f"substring({digits}, {e} + 2, length({digits})))")
    padded = f"concat({sign}, {digits}, repeat('0', {e} + 1 - length({digits})), '.0')"
    return (f"CASE WHEN NOT contains({text}, 'E') THEN {text} WHEN {e} < 0 THEN {small} "
            f"WHEN length({digits}) > {e} + 1 THEN {split} ELSE {padded} END")


def as_text_sql(name: str, data_type: T.DataType) -> str:
    """SQL expression rendering column ``name`` of the given type as text."""
    column = _quoted(name)
    if isinstance(data_type, T.StringType):
        return column
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text_sql(f"CAST({column} AS DOUBLE)")
    return f"CAST({column} AS STRING)"


def as_text(column: Column, data_type: T.DataType) -> Column:
    """Render one column of the given type as text."""
    if isinstance(data_type, T.StringType):
        return column
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(column.cast("double"))
    return column.cast("string")


def text_columns(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """Every (or each named) column of ``df`` rendered as text, same names."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(types)
    return [F.expr(f"{as_text_sql(name, types[name])} AS {_quoted(name)}") for name in names]


def rows_as_text(df: DataFrame) -> DataFrame:
    """The whole table with every column rendered as text."""
    return df.select(*text_columns(df))


def whole_json(text: Column, ddl: str, single_quotes: bool = False) -> Column:
    """``text`` parsed as one JSON value of type ``ddl``; null when anything else stands before or after it.

    Spark's parser ignores what follows a complete value. The text is therefore
    parsed as a field of an object whose last field must be reached, and must
    also be the only element of an array, which a text that adds fields of its own is not.
    """
    framed = F.from_json(F.concat(F.lit('{"value": '), text, F.lit(', "reached": 1}')),
                         f"value {ddl}, reached INT", {"allowSingleQuotes": str(single_quotes).lower()})
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.get(F.filter(F.array(framed), lambda f: (f["reached"] == 1) & alone), F.lit(0))["value"]


def suffix_key(key: Column, suffix: str) -> Column:
    """A key rendered as decimal text with a suffix; null stays null."""
    return F.concat(key.cast("string"), F.lit(suffix))


def format_time(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A time rendered to the second (or by ``pattern``)."""
    return F.date_format(ts, pattern)
