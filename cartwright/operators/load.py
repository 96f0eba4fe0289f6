"""Fitting curated rows to a table schema by column name.

Columns match by name ignoring case and position. A table column the source
lacks loads as NULL; source columns the table lacks are ignored; two source
columns equal but for case are an error. Values convert to the table's types.
Numbers bound for a decimal column are checked: a row holding NaN, an infinity
or a value too large for its column does not fit and goes to a reject output,
so nothing is silently turned into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from cartwright.functions.convert import decimal_misfit, to_decimal

REJECT_REASON = "reject_reason"


class ColumnMatchError(ValueError):
    """The source columns cannot be matched to the table unambiguously."""


def match_columns(source_columns: list[str], schema: StructType) -> dict[str, str | None]:
    """Map each table column to the source column of the same name, ignoring case."""
    by_lower: dict[str, list[str]] = {}
    for c in source_columns:
        by_lower.setdefault(c.lower(), []).append(c)
    clashes = {k: v for k, v in by_lower.items() if len(v) > 1}
    if clashes:
        raise ColumnMatchError(f"source columns differ only by case: {sorted(clashes.values())}")
    mapping = {f.name: (by_lower.get(f.name.lower()) or [None])[0] for f in schema.fields}
    if all(v is None for v in mapping.values()):
        raise ColumnMatchError("no source column matches the table")
    return mapping


@dataclass(frozen=True)
class FittedLoad:
    """Rows ready for the table, and the rows that do not fit with their reason."""

    rows: DataFrame
    rejects: DataFrame


def fit_to_schema(df: DataFrame, schema: StructType, carry: tuple[str, ...] = ()) -> FittedLoad:
    """Select ``df``'s columns by name into ``schema``'s order and types, splitting off misfits.

    ``carry`` names extra columns kept after the table's columns, such as an
    arrival position used to order versions of a row.
    """
    mapping = match_columns([c for c in df.columns if c not in carry], schema)
    values: list[Column] = []
    misfits: list[Column] = []
    for field in schema.fields:
        src = mapping[field.name]
        if src is None:
            values.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src}`")
        if isinstance(field.dataType, DecimalType):
            dtype = field.dataType.simpleString()
            values.append(to_decimal(c, dtype).alias(field.name))
            misfits.append(F.when(decimal_misfit(c, dtype), F.lit(field.name)))
        else:
            values.append(c.cast(field.dataType).alias(field.name))
    values += [F.col(c) for c in carry]
    if not misfits:
        rows = df.select(values)
        return FittedLoad(rows, rows.withColumn(REJECT_REASON, F.lit(None).cast("string")).limit(0))
    reason = F.concat_ws(",", *misfits) if len(misfits) > 1 else misfits[0]
    flagged = df.select(*values, F.nullif(reason, F.lit("")).alias(REJECT_REASON))
    # The check reads the source once; both outputs are cheap projections of it.
    rows = flagged.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    rejects = df.withColumn(REJECT_REASON, F.nullif(reason, F.lit(""))).filter(F.col(REJECT_REASON).isNotNull())
    return FittedLoad(rows, rejects)

