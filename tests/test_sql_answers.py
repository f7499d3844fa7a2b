"""Every table-reading job against the SQL statement of its answer, run by DuckDB on the same tables."""

import decimal
import os

import duckdb
import pytest

from tidewater.plans import numbers, text
SCALES = ["sf0.001", "odd"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return int(value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sorted(rows):
    return sorted((_norm(tuple(r)) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for file in os.listdir(folder):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{folder}/{file}')")
    yield folder, con
    con.close()


def test_vocabulary_of_text_files_matches_sql(spark, tables, tmp_path):
    folder, con = tables
    lines = con.sql("SELECT file_name, value FROM text_lines ORDER BY file_name, line_no").fetchall()
    files = {}
    for file_name, value in lines:
        files.setdefault(file_name, []).append(value)
    for i, (file_name, values) in enumerate(sorted(files.items())):
        (tmp_path / f"file{i}.txt").write_bytes("".join(v + "\n" for v in values).encode("utf-8"))
    got = [tuple(r) for r in text.count_distinct_words(spark, str(tmp_path)).collect()]
    assert got == con.sql(text.VOCABULARY_SIZE_SQL).fetchall()
