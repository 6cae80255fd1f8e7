import pytest

from cohortlens import session


def test_uses_configured_checkpoint_dir(spark, tmp_path):
    configured_spark = spark.newSession()
    configured_spark.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    configured_spark.conf.set(session.CHECKPOINT_SETTING, str(tmp_path))
    assert session.ensure_checkpoint_dir(configured_spark) == str(tmp_path)


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.ensure_checkpoint_dir(spark)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(spark, spark.range(3).count, lambda: "done") == [
        3,
        "done",
    ]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
