"""Flat columns from nested ones: structs, arrays and maps of any depth.

One walk over the schema finds every flat column and the expression that yields it. A struct
field is named ``parent.child``, an array's element ``parent[]`` (its position ``parent_index``)
and a map's entry ``parent->key``. Columns keep the order of the schema, and of the keys.

Arrays become rows: sibling arrays multiply (a cross product, not a zip), and a NULL or empty
array keeps its row with a NULL element. The keys of a map are looked up on the input rows, before
any array has multiplied them. Names that are equal but for case get ``_2``, ``_3`` and so on in
column order, because tables and files do not tell them apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.names import col, quote

NESTED = (T.StructType, T.ArrayType, T.MapType)


def distinct_names(names: Sequence[str]) -> list[str]:
    """The names with a number after each that equals an earlier one but for case."""
    taken: set[str] = set()
    out = []
    for name in names:
        free, number = name, 1
        while free.lower() in taken:
            number += 1
            free = f"{name}_{number}"
        taken.add(free.lower())
        out.append(free)
    return out


class _Walk:
    """The flat columns found so far, and the input with one row per array element."""

    def __init__(self, df: DataFrame, positions: bool, keys: Mapping[str, Sequence]):
        self.source = df
        self.rows = df
        self.positions = positions
        self.keys = keys
        self.found: list[tuple[str, Column]] = []
        self.arrays = 0

    def visit(self, name: str, kind: T.DataType, value: Column, held: Column, levels: int | None) -> None:
        """Add the flat columns of one value.

        ``value`` is the value in ``rows``; ``held`` is an array of all such values in one row of
        the source, through which keys are found.
        """
        if levels == 0 or not isinstance(kind, NESTED):
            self.found.append((name, value))
            return
        deeper = None if levels is None else levels - 1
        present = F.filter(held, lambda v: v.isNotNull())
        if isinstance(kind, T.MapType):
            given = self.keys.get(name)
            for key in self.keys_in(present) if given is None else given:
                entry = lambda m: F.try_element_at(m, F.lit(key))
                self.visit(f"{name}->{key}", kind.valueType, entry(value), F.transform(present, entry), deeper)
        elif isinstance(kind, T.StructType):
            for field in kind.fields:
                member = lambda s: s.getField(field.name)
                self.visit(f"{name}.{field.name}", field.dataType, member(value), F.transform(present, member), deeper)
        else:
            self.arrays += 1
            element, position = f"element {self.arrays}", f"position {self.arrays}"
            self.rows = self.rows.select("*", F.posexplode_outer(value).alias(position, element))
            if self.positions:
                self.found.append((f"{name}_index", col(position)))
            self.visit(f"{name}[]", kind.elementType, col(element), F.flatten(present), deeper)

    def keys_in(self, maps: Column) -> list:
        """Distinct keys of an array of maps over all source rows, in order (runs one job)."""
        keys = self.source.select(F.explode(F.flatten(F.transform(maps, F.map_keys))).alias("key")).distinct()
        return sorted(row["key"] for row in keys.collect())


def flatten(
    df: DataFrame,
    *,
    only: str | None = None,
    levels: int | None = None,
    with_index: bool = False,
    sort_columns: bool = False,
    map_keys_by_column: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Replace nested columns by flat ones.

    ``only`` names one column to flatten and ``levels`` how deep (by default all, to the end).
    ``map_keys_by_column`` gives keys of map columns by generated name, so that no job looks for
    them; streams must give them. A map without keys leaves no column. ``sort_columns`` orders
    the result by quoted name in code-point order.
    """
    if only is not None and only not in df.columns:
        raise ValueError(f"there is no column {only!r}")
    # Plain names while walking: the columns' own may hold dots or differ only in case.
    walk = _Walk(df.toDF(*[f"column {i}" for i in range(len(df.columns))]), with_index, map_keys_by_column or {})
    for i, field in enumerate(df.schema.fields):
        value = col(f"column {i}")
        walk.visit(field.name, field.dataType, value, F.array(value), levels if only in (None, field.name) else 0)
    if sort_columns:
        walk.found.sort(key=lambda column: quote(column[0]))
    names = distinct_names([name for name, _ in walk.found])
    return walk.rows.select(*[value.alias(name) for name, (_, value) in zip(names, walk.found, strict=True)])


def flat_row_count(phones, orders) -> Column:
    """Rows full flattening makes for one profile: phones times the order-and-sku rows.

    Mirrors :func:`flatten` without running it: a NULL or empty array counts 1, NULL elements
    count as elements.
    """
    n_phones = F.when(phones.isNull(), F.lit(0)).otherwise(F.size(phones))
    order_rows = F.aggregate(
        F.coalesce(orders, F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, o: acc + F.greatest(F.lit(1), F.coalesce(F.size(o.getField("skus")), F.lit(1))),
    )
    return F.greatest(F.lit(1), n_phones).cast("bigint") * F.greatest(F.lit(1).cast("bigint"), order_rows)
