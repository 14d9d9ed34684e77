"""Reading a whole table over JDBC in parallel ranges gives exactly its rows (embedded Derby)."""

from __future__ import annotations

import pytest

from copyproof.sources.tables import TableSource, read_table, string_range_predicates
from tests.compare import rows_of

TEXT_COLUMNS = ["emp_no", "first_name", "mid_init", "last_name", "work_dept", "phone_no", "job", "sex"]


@pytest.fixture(scope="module")
def derby_staff(spark, small_dir, tmp_path_factory):
    url = f"jdbc:derby:{tmp_path_factory.mktemp('derby')}/db;create=true"
    staff = spark.read.parquet(f"{small_dir}/staff_source.parquet")
    staff.write.jdbc(url, "STAFF", mode="overwrite",
                     properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    return url, staff


def _source(url: str, **kw) -> TableSource:
    return TableSource("jdbc", options={"url": url, "dbtable": "STAFF",
                                        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}, **kw)


def _text_query(staff) -> str:
    """Derby stores Spark strings as CLOB, which cannot be compared; read them as VARCHAR."""
    cols = [f'CAST("{c}" AS VARCHAR(400)) AS "{c}"' if c in TEXT_COLUMNS else f'"{c}"' for c in staff.columns]
    return f"SELECT {', '.join(cols)} FROM STAFF"


def test_text_key_ranges(spark, derby_staff):
    url, staff = derby_staff
    preds = string_range_predicates('"emp_no"', ["0000050", "0000100", "0000150"])
    src = TableSource("jdbc", options={"url": url, "query": _text_query(staff),
                                       "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
                      range_predicates=preds)
    df = read_table(spark, src)
    assert df.rdd.getNumPartitions() == len(preds) == 4
    assert rows_of(df) == rows_of(staff)


def test_numeric_bounds(spark, derby_staff):
    url, staff = derby_staff
    df = read_table(spark, _source(url, partition_column='"ed_level"', lower_bound=10, upper_bound=22,
                                   num_partitions=4))
    assert df.rdd.getNumPartitions() == 4
    assert rows_of(df) == rows_of(staff)
