"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet datasets."""

import math
import os

import duckdb

DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def _sortable(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = ("nan",) if math.isnan(v) else round(v, 6)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.sql(sql)


def assert_matches(df, data_dir, sql):
    rel = duckdb_rows(data_dir, sql)
    assert df.columns == list(rel.columns)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    got = sorted((tuple(r) for r in df.collect()), key=_sortable)
    want = sorted(rel.fetchall(), key=_sortable)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
