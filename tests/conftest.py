"""Shared pytest fixtures."""

import os

import pytest
from hypothesis import HealthCheck, settings

from addonkeys import Catalog, build_session
from addonkeys.runtime import skew
from tests import awkward
from tests.support import LARGE_DATA_SETTINGS, session_settings, write_tables

# Disable Hypothesis timing checks, since load from Spark makes per-example timings unreliable.
settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a fractional-hour UTC offset to expose code that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.tables(), [])
    )


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def counting_passes(monkeypatch):
    """Return a list that records the key columns and tables of each hot key detection pass."""
    calls, original_plan_lanes = [], skew._plan_lanes

    def record_call(on, *tables):
        calls.append((tuple(on), tables))
        return original_plan_lanes(on, *tables)

    monkeypatch.setattr(skew, "_plan_lanes", record_call)
    return calls


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    """Write a catalog of ten add-ons. 1, 2 and 3 are chained by shared owners; 4 is a tombstone; 5 has no guid;
    6 has no owner, slug or version; 7 has a numeric slug and no primary owner; 8 has two primary owners.
    """
    return write_tables(
        tmp_path_factory.mktemp("small"),
        addons=[
            (0, "zero@example.org", "zero"),
            (1, "alpha@example.org", "alpha"),
            (2, "{00000000-0000-4000-8000-000000000002}", "beta"),
            (3, "@gamma", "gam,ma"),
            (4, "guid-reused-by-pk-1", "retired"),
            (5, None, "no-guid"),
            (6, "orphan@example.org", None),
            (7, "eta@example.org", "2048"),
            (8, "theta@example.org", "theta"),
            (9, "iota@example.org", "iota"),
        ],
        addons_users=[
            *[
                (0, 60, 0),
                (1, 10, 0),
                (1, 20, 1),
                (2, 20, 0),
                (2, 15, 1),
                (3, 15, 0),
                (4, 40, 0),
            ],
            *[(5, 10, 0), (7, 40, 1), (8, 50, 0), (8, 51, 0), (9, 10, 0), (99, 10, 0)],
        ],
        addon_versions=[
            (101, 1),
            (102, 1),
            (201, 2),
            (301, 3),
            (401, 4),
            (801, 8),
            (901, 9),
        ],
        version_files=[
            (101, 0),
            (102, 1),
            (102, 1),
            (201, 0),
            (401, 1),
            (801, None),
            (901, 1),
        ],
    )


@pytest.fixture(scope="session")
def catalog(spark, small_dir):
    return Catalog.from_parquet(spark, small_dir)
