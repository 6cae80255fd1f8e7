import os
import shutil
from pathlib import Path

import pytest

from cohortlens.models.bundles import load_served_bundles
from cohortlens.plans.preparation import prepare_training_data
from cohortlens.session import build_session

pytest.register_assert_rewrite("tests.support")

MODEL_TABLES = ("model_bundles", "model_inputs", "model_trees")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # AQE would otherwise coalesce small tables into one partition, hiding cross-partition bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def new_data_dir(spark, small_data, tmp_path_factory):
    """Return a factory for data directories with only the model tables; tests add their own."""

    def create_data_dir() -> str:
        directory = tmp_path_factory.mktemp("data")
        for name in MODEL_TABLES:
            source = Path(small_data) / f"{name}.parquet"
            (shutil.copytree if source.is_dir() else shutil.copyfile)(
                source, directory / source.name
            )
        return str(directory)

    return create_data_dir


@pytest.fixture
def data_dir(new_data_dir) -> str:
    return new_data_dir()


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def served(spark, small_data):
    """Return the served model bundles, keyed by model family."""
    return {
        bundle.model.family: bundle for bundle in load_served_bundles(spark, small_data)
    }


@pytest.fixture(scope="session")
def prepared_dir(spark, medium_data, tmp_path_factory) -> str:
    directory = str(tmp_path_factory.mktemp("prepared"))
    prepare_training_data(spark, medium_data, directory)
    return directory
