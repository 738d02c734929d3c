import os
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest

from loanloom import build_session
from loanloom.sources.files import Folder
from tests.awkward import generate_edge_case_tables
from tests.bank import Bank
from tests.conditions import override_sql_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            # This zone has midnight DST transitions: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(sample_data, tmp_path_factory) -> dict[str, Path]:
    """Return dataset directories by name: each scale factor, 'awkward' (edge cases) and 'empty'."""
    edge_case_bank = Bank(tmp_path_factory.mktemp("awkward"))
    for name, rows in generate_edge_case_tables(seed=1).items():
        edge_case_bank.add(name, *rows[::2]).add(name, *rows[1::2])
    sample_dirs = {
        scale: sample_data / scale for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    empty_bank = Bank(tmp_path_factory.mktemp("empty"))
    return sample_dirs | {"awkward": edge_case_bank.folder, "empty": empty_bank.folder}


@pytest.fixture
def bank(tmp_path) -> Bank:
    return Bank(tmp_path / "tables")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(override_sql_conf(spark, settings))


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small data stays spread across all shuffle partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that fails a job between writing a table's files and committing."""

    @contextmanager
    def inject_commit_failure(table_name: str):
        original_create_text = Folder.create_text

        def failing_create_text(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(f"/{table_name}"):
                raise OSError("stopped by the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", failing_create_text)
            yield

    return inject_commit_failure
