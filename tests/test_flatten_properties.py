"""Properties of full flattening on random nested schemas and rows (all made up)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from sluice.operators import nested

LEAVES = [T.IntegerType(), T.StringType()]


def schemas_(depth=2):
    leaf = st.sampled_from(LEAVES)
    if depth == 0:
        return leaf
    inner = schemas_(depth - 1)
    return st.one_of(
        leaf,
        st.lists(inner, min_size=1, max_size=2).map(
            lambda ts: T.StructType([T.StructField(f"f{i}", t, True) for i, t in enumerate(ts)])
        ),
        inner.map(lambda t: T.ArrayType(t, True)),
        inner.map(lambda t: T.MapType(T.StringType(), t, True)),
    )


def values(dtype, draw):
    if draw(st.integers(0, 5)) == 0:
        return None
    if isinstance(dtype, T.IntegerType):
        return draw(st.integers(-3, 3))
    if isinstance(dtype, T.StringType):
        return draw(st.sampled_from(["a", "B", " c ", ""]))
    if isinstance(dtype, T.StructType):
        return tuple(values(f.dataType, draw) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return [values(dtype.elementType, draw) for _ in range(draw(st.integers(0, 2)))]
    return {k: values(dtype.valueType, draw) for k in draw(st.sets(st.sampled_from(["k1", "k2"]), max_size=2))}


def rows_of(dtype, v):
    """Rows full flattening makes from one value: arrays multiply, NULL/empty counts 1."""
    if isinstance(dtype, T.StructType):
        out = 1
        for f, x in zip(dtype.fields, v if v is not None else [None] * len(dtype.fields)):
            out *= rows_of(f.dataType, x)
        return out
    if isinstance(dtype, T.ArrayType):
        if not v:
            return rows_of(dtype.elementType, None)
        return sum(rows_of(dtype.elementType, x) for x in v)
    if isinstance(dtype, T.MapType):
        # Each key becomes a column; a key missing from this row's map gives NULL (one row).
        out = 1
        for x in (v or {}).values():
            out *= rows_of(dtype.valueType, x)
        return out
    return 1


@st.composite
def frames(draw):
    cols = draw(st.lists(schemas_(), min_size=1, max_size=3))
    schema = T.StructType([T.StructField(f"c{i}", t, True) for i, t in enumerate(cols)])
    data = [tuple(values(f.dataType, draw) for f in schema.fields) for _ in range(draw(st.integers(0, 3)))]
    return schema, data


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(frames())
def test_flatten_properties(spark, frame):
    schema, data = frame
    df = spark.createDataFrame(data, schema)
    flat = nested.flatten(df, with_index=True)
    assert not any(isinstance(f.dataType, nested.NESTED) for f in flat.schema.fields)
    expected = sum(rows_of(schema, row) for row in data)
    assert flat.count() == expected
    again = nested.flatten(flat)
    assert again.columns == flat.columns
