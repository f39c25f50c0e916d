"""Jobs over the shared tables, checked against the SQL kept beside each job (run in DuckDB)."""

import math

import duckdb
import pytest

from hearth.plans import extract_jobs


def _norm(rows):
    def one(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        if hasattr(v, "isoformat"):
            return v.isoformat()
        return v
    return sorted((tuple(one(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    def connect(folder):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in ("price_paid", "price_paid_lines", "price_paid_updates", "price_paid_resales"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con
    return connect


def test_header_subset_round_trip(spark, data_root, duck):
    folder = f"{data_root}/sf0.001"
    df = extract_jobs.read_csv_with_header(spark, folder, n=200)
    assert df.columns[:3] == ["transaction_id", "price", "date"]
    assert dict(df.dtypes)["price"] == "double"
    want = duck(folder).sql("""SELECT count(*) FROM (
        SELECT line FROM price_paid_lines ORDER BY landed_at, file_name, line_no LIMIT 200)
        WHERE trim(line) <> ''""").fetchall()[0][0]
    assert df.count() == want
