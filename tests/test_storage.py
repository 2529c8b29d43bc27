from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logmill.sources.parquet import write_parquet
from logmill.sources.scratch import materialize, new_scratch_path
from logmill.sources.table import SchemaMismatchError, Table
from tests.builders import SimulatedCrash, make_df, stop_at_table_write
from tests.comparison import to_multiset

SCHEMA = "key string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "log table"))
    table.overwrite(make_df(spark, [("a", 1)], SCHEMA))
    return table


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("n", F.col("n") + 1))
    assert Table(spark, table.path).read().collect() == [("a", 2)]
    assert snapshot_df.collect() == [("a", 1)]
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_rows(table):
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn("n", F.raise_error("broken").cast("long"))
        )
    with pytest.raises(SimulatedCrash), stop_at_table_write(1):
        table.append(table.read(), "again")
    assert table.read().collect() == [("a", 1)]
    assert table.labels() == []


def test_labelled_write_is_idempotent(spark, table):
    for _ in range(2):
        table.append(make_df(spark, [("b", 2)], SCHEMA), "load-1")
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="label"):
        table.append(table.read(), "../elsewhere")


def test_schema_evolution_is_opt_in_and_additive_only(spark, table):
    new_column_df = make_df(spark, [("x", "b")], "note string, key string")
    with pytest.raises(SchemaMismatchError, match="lacks the columns note"):
        table.append(new_column_df)
    with pytest.raises(SchemaMismatchError, match="n is bigint"):
        table.overwrite(
            make_df(spark, [("b", "2")], "key string, n string"), add_columns=True
        )
    table.append(new_column_df, add_columns=True)
    assert table.read().columns == ["key", "n", "note"]
    assert to_multiset(table.read()) == to_multiset([("a", 1, None), ("b", None, "x")])


def test_empty_partitioned_table_is_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    for rows in ([], [("a", 1)]):
        table.append(make_df(spark, rows, SCHEMA))
        assert table.read().collect() == rows


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "missing")).read()


def test_write_parquet_rejects_overwriting_its_input(spark, tmp_path):
    path = str(tmp_path / "my logs")
    stored_df = write_parquet(make_df(spark, [("a", 1)], SCHEMA), path)
    for target in (path, str(tmp_path)):
        with pytest.raises(ValueError, match="holds input"):
            write_parquet(stored_df, target)
    assert stored_df.collect() == [("a", 1)]


def test_materialize_writes_under_checkpoint_dir(spark):
    [file] = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "test")
