import os

import pytest

from firmfold.session import TASK_BUDGET, build_session
from tests import awkward
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Jobs on tiny tables finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Stop workers from accidentally importing the package from the working directory,
            # since it may not be installed on executors.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset of about 10,000 source rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Create small tables with nulls, blanks, duplicates, ties and malformed lines."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_budget(spark):
    """Lower the task budget so that even small groups trigger skew handling."""
    with settings(spark, {TASK_BUDGET: 16}):
        yield


@pytest.fixture(params=["calm", "crowded"])
def either_route(request):
    """Run a test once with the default task budget and once with `tiny_budget`."""
    if request.param == "crowded":
        request.getfixturevalue("tiny_budget")
