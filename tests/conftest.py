import pytest
from pyspark.sql import SparkSession

from cabledger.operators import slices
from cabledger.operators.zones import build_zone_map
from cabledger.schemas import ZONES
from cabledger.session import SETTINGS
from cabledger.sources.lake import Lake
from cabledger.sources.store import Store
from cabledger.streaming.batches import StreamConfig
from tests.support import NOW, create_dataframe

# No test runs long enough for the JVM's optimizing compiler to pay off.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession with a non-UTC time zone and codegen fallback disabled."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.codegen.fallback", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def zones(spark):
    """Provide two adjacent square zones: West (longitude 0 to 1) and East (longitude 1 to 2)."""
    boxes = [("West", 1, 0.0, 1.0, 0.0, 1.0), ("East", 2, 0.0, 1.0, 1.0, 2.0)]
    return build_zone_map(create_dataframe(spark, ZONES, boxes))


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the skew threshold so that a key with a few dozen rows counts as a hot key."""
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 5)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "progress"), clock=lambda: NOW)
