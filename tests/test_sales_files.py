"""Merging the small files of a raw sales table while it is read and loaded."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from salesmart.operators import sales_files
from salesmart.schemas import SALES
from salesmart.sources.tables import new_work_dir


def _sales(spark, days, copies=1):
    rows = [
        (i, 1, 2, 3, 4, None, None, None, f"T{i}", f"sales/2024/{day:%m/%d}/a.csv")
        for day in days for i in range(20) for _ in range(copies)
    ]
    return spark.createDataFrame(rows, SALES)


def _days(first, n):
    import datetime as dt

    return [dt.date(2024, 1, first) + dt.timedelta(i) for i in range(n)]


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _in_use(spark, store):
    return {f.file: f for f in sales_files._files(spark, store, "in use")}


def test_each_month_keeps_one_small_file_and_every_row(spark):
    store = new_work_dir(spark, "sales-files-test")
    first, second = _sales(spark, _days(20, 20), copies=2), _sales(spark, _days(25, 3))
    sales_files.append_sales(first, store)
    assert len(_in_use(spark, store)) >= 20
    reader = sales_files.read_sales(spark, store)
    assert sales_files.merge_small_files(spark, store) == []
    merged = _in_use(spark, store)
    assert len(merged) == 2
    # Whoever began to read before the merge still finds all rows.
    assert _rows(reader) == _rows(sales_files.read_sales(spark, store)) == _rows(first)
    assert sales_files.merge_small_files(spark, store) == [] and _in_use(spark, store) == merged
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
        reader.collect()
    sales_files.append_sales(second, store)
    sales_files.merge_small_files(spark, store)
    assert len(_in_use(spark, store)) == 2
    assert _rows(sales_files.read_sales(spark, store)) == _rows(first.union(second))


def test_large_files_stay_and_a_killed_merge_changes_nothing(spark, monkeypatch):
    store = new_work_dir(spark, "sales-files-test")
    sales = _sales(spark, _days(1, 6))
    sales_files.append_sales(sales, store)
    before = _in_use(spark, store)
    assert sales_files.merge_small_files(spark, store, target_bytes=10) == [] and _in_use(spark, store) == before

    written = sales_files._written

    def killed(*args):
        written(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(sales_files, "_written", killed)
    with pytest.raises(KeyboardInterrupt):
        sales_files.merge_small_files(spark, store)
    monkeypatch.undo()
    assert _rows(sales_files.read_sales(spark, store)) == _rows(sales)
    assert sales_files.merge_small_files(spark, store) == []
    assert len(_in_use(spark, store)) == 1 and _rows(sales_files.read_sales(spark, store)) == _rows(sales)


def test_files_are_written_without_sorting_their_rows(spark, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(name), DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        if "/data/" in path:
            seen.append(int(spark.conf.get(name)))
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    store = new_work_dir(spark, "sales-files-test")
    sales = _sales(spark, _days(20, 20))
    sales_files.append_sales(sales, store)
    sales_files.merge_small_files(spark, store)
    assert len(seen) == 2 and min(seen) > 0 and spark.conf.get(name) == before
    assert _rows(sales_files.read_sales(spark, store)) == _rows(sales)


def test_empty_table(spark):
    store = new_work_dir(spark, "sales-files-test")
    sales_files.append_sales(spark.createDataFrame([], SALES), store)
    assert sales_files.merge_small_files(spark, store) == [] and sales_files.read_sales(spark, store).count() == 0
