"""Test publishing against an embedded, in-process Derby database."""

import pytest

from logmill.jobs import loads
from logmill.record import CLEAN_SCHEMA
from logmill.sources.database import Database, create_embedded_database
from logmill.sources.table import Table
from tests.builders import make_df


@pytest.fixture
def database(spark, tmp_path):
    return create_embedded_database(spark, tmp_path.name)


def make_clean_df(spark, records):
    return make_df(spark, [record.parsed() for record in records], CLEAN_SCHEMA.toDDL())


def test_database_repr_hides_credentials():
    # This is a dummy password.
    url = "jdbc:postgresql://db.example/logs?password=made-up"
    database = Database(url, {"password": "made-up"})
    assert "made-up" not in repr(database)
