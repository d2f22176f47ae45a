import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import write_tables
from tidemark.files import Folder
from tidemark.operators.skew import HOT_KEY_ROWS_CONF
from tidemark.session import build_session
from tidemark.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def realistic(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, location) -> Warehouse:
    return Warehouse(spark, location)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def every_busy_key_is_hot(configure):
    configure({HOT_KEY_ROWS_CONF: "5"})


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a failure just before or after a job commits its nth manifest, and assert that it is raised."""

    @contextmanager
    def inject_failure(number: int, after: bool = False):
        original_create_text = Folder.create_text
        call_counter = count(1)

        def create_text(folder: Folder, name: str, text: str) -> None:
            call_number = next(call_counter)
            if call_number < number or (call_number == number and after):
                original_create_text(folder, name, text)
            if call_number >= number:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_text)
            yield

    return inject_failure
