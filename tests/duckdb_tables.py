"""The input tables as DuckDB views, and rows in a form that can be compared."""

import duckdb

TABLES = ["recall_raw", "outbreak_raw", "recall_pages", "outbreak_export", "pathogen_keywords"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
