import pytest
from pyspark.sql import SparkSession

from clinimart.operators import copies
from clinimart.paths import make_unique_name
from clinimart.session import build_session
from clinimart.sources.relational import RelationalDatabase
from clinimart.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.feeds import MAX_ROWS_PER_PARTITION, write_feed_with_duplicates
from tests.support import get_test_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A small local session in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:+UseParallelGC",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings) -> None:
    """Disable auto-broadcast and partition coalescing to plan small tables like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def serving(spark) -> Warehouse:
    return Warehouse.scratch(spark, "serving")


@pytest.fixture
def database(spark) -> RelationalDatabase:
    """An in-memory Derby database embedded in the Spark JVM; it opens no port."""
    url = f"jdbc:derby:memory:{make_unique_name('test')};create=true"
    return RelationalDatabase(spark, url, schema="APP", connections=2)


@pytest.fixture(params=["serving", "database"])
def target(request):
    """Parametrize a test over each type of sink that jobs can write to."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def many_tasks_dir(spark, tmp_path, monkeypatch) -> str:
    """A small feed, with per-task row limits lowered so it is partitioned like a large one."""
    monkeypatch.setattr(copies, "ROWS_PER_TASK", MAX_ROWS_PER_PARTITION)
    monkeypatch.setattr(copies, "SAMPLED_PER_TASK", MAX_ROWS_PER_PARTITION // 2)
    return write_feed_with_duplicates(tmp_path)


@pytest.fixture
def few_copies_dir(many_tasks_dir, tmp_path_factory) -> str:
    """Like ``many_tasks_dir``, but only the first ten consultations are duplicated."""
    return write_feed_with_duplicates(tmp_path_factory.mktemp("few_copies"), copied=10)
