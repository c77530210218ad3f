import io
import os
import re
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from talekin.runtime import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the exports sf0.001 and sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffles(monkeypatch, configure) -> list[set[str]]:
    """Capture the input columns of each shuffle in a test's Parquet writes, with auto-broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        with redirect_stdout(io.StringIO()) as plan:
            writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
        )
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffle_columns
