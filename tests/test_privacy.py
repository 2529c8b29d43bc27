"""Erasure and pseudonymous exports. All keys, users and addresses are made up for the tests."""

import hmac
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logmill.functions.addresses import network_prefix
from logmill.functions.hashing import hmac_sha256
from logmill.jobs.privacy import erase_users, export_pseudonymized
from logmill.queries.dataset import create_partitioned_scratch_table
from tests.builders import (
    RUN_TIME,
    Log,
    SimulatedCrash,
    get_data_file_mtimes,
    make_df,
    stop_at_table_write,
    read_values_on_disk,
)
from tests.comparison import to_multiset


@pytest.mark.parametrize("stopped_write", [1, 2])
def test_erasure_removes_user_from_all_files_after_crash_and_retry(
    spark, stopped_write
):
    retained_logs = [
        Log(user_id="U1"),
        Log(user_id="U1"),
        Log("b", "2024-05-06T10:00:00Z", "u2"),
    ]
    logs = [*retained_logs, Log(), Log("c", "2024-05-07T10:00:00Z")]
    table = create_partitioned_scratch_table(
        make_df(spark, [log.stored() for log in logs], "stored_logs")
    )
    original_mtimes = get_data_file_mtimes(table.path, "date=2024-05-06")
    request_rows = [
        (1, "u1", RUN_TIME),
        (2, "u1", datetime(2024, 3, 1)),
        (3, None, RUN_TIME),
    ]
    requests_df = make_df(spark, request_rows, "erasure_requests")

    with pytest.raises(SimulatedCrash), stop_at_table_write(stopped_write):
        erase_users({"live": table}, requests_df)
    report_df = erase_users({"live": table}, requests_df)

    removed_on_retry = 2 if stopped_write == 1 else 0
    assert to_multiset(report_df) == to_multiset(
        [
            ("u1", datetime(2024, 3, 1), removed_on_retry, 0),
            ("U1", None, 0, 2),
            ("u2", None, 0, 1),
        ]
    )
    assert sorted(read_values_on_disk(table.path, "user_id")) == ["U1", "U1", "u2"]
    assert to_multiset(table.read()) == to_multiset(
        log.stored() for log in retained_logs
    )
    assert (
        original_mtimes
        and get_data_file_mtimes(table.path, "date=2024-05-06") == original_mtimes
    )


@pytest.mark.parametrize("key", [b"short", b"k" * 64, "é".encode() * 40])
def test_hmac_sha256_matches_standard_library(spark, key):
    texts = ["", " ", "u1", "ユーザー" * 30]
    hashed_df = make_df(spark, zip(texts), "text string").select(
        "text", hmac_sha256(key, F.col("text"))
    )
    assert to_multiset(hashed_df) == to_multiset(
        (t, hmac.digest(key, t.encode(), "sha256").hex()) for t in texts
    )


def test_ip_address_is_truncated_to_network_prefix(spark):
    expected_prefixes = {
        "10.0.255.17": "10.0.255.0/24",
        "0.0.0.0": "0.0.0.0/24",
        "2001:0DB8:00a0:1:2:3:4:5": "2001:db8:a0::/48",
        "2001:db8::1": "2001:db8:0::/48",
        "0000::": "0:0:0::/48",
        "::": "0:0:0::/48",
        "::2:3:4:5:6:7:8": "0:2:3::/48",
        "1::3:4:5:6:7:8": "1:0:3::/48",
    }
    invalid_addresses = [
        "10.0.0.01",
        "10.0.0.256",
        " 10.0.0.1",
        "10.0.0.1\n",
        "::ffff:10.0.0.1",
        "1::2::3",
    ]
    expected_prefixes |= dict.fromkeys(
        [*invalid_addresses, "1:2:3:4:5:6:7::8", "fe80::1%eth0", "", None]
    )
    df = make_df(spark, zip(expected_prefixes), "address string")
    assert (
        dict(df.select("address", network_prefix(F.col("address"))).collect())
        == expected_prefixes
    )


def test_export_pseudonymizes_identifiers_and_overwrites_previous_export(
    spark, tmp_path
):
    path, key = str(tmp_path), b"key"
    export_pseudonymized(make_df(spark, [Log("earlier")]), path, key, RUN_TIME)
    logs = [Log(None), Log(None, ip_address="10.0.0.2"), Log("faulty", status=None)]
    exported_df = export_pseudonymized(make_df(spark, logs), path, key, RUN_TIME)
    expected_log = Log(
        None, user_id=hmac.digest(key, b"u1", "sha256").hex(), ip_address="10.0.0.0/24"
    )
    assert exported_df.collect() == [expected_log.parsed()] * 2
    assert {"user_id", "ip_address"}.isdisjoint(spark.read.parquet(path).columns)
