import os

import pytest

from riskspark.session import get_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Disable the JVM's optimising compiler: the tests run thousands of jobs too short to benefit from it.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Keep the working directory off the workers' import path so that, as on a cluster, they cannot import this package.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = get_spark_session("riskspark-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_test_data_dir("sf0.001")
