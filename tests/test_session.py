import threading

import pytest

from logmill.session import cached, run_concurrently, session_settings


def test_steps_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_job_group() -> str:
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, get_job_group, get_job_group) == [
            "nightly",
            "nightly",
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_step_error_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_settings_are_restored_and_cache_is_released_on_error(spark):
    df = spark.range(3)
    settings = {"spark.sql.shuffle.partitions": "3", "spark.logmill.trial": "on"}
    with pytest.raises(KeyError), session_settings(spark, settings), cached(df):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
    assert not df.is_cached
