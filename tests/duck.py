"""Run reference SQL in DuckDB over the Parquet tables of one folder."""

import duckdb

TABLES = ("reviews", "review_updates", "lexicon", "labelled_texts")


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return columns, [tuple(_plain(v) for v in r) for r in rows]


def _plain(value):
    # DuckDB returns timestamps with time zone as aware datetimes; Spark
    # returns naive UTC datetimes.
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value
