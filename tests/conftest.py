import pytest

from platelot.session import build_session
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "platelot-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Run the test on the large-data code paths."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run the test on both the small-data and large-data code paths."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield
