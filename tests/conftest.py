from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from panelcast.cli import JOBS
from panelcast.plans.inputs import build_features
from panelcast.session import build_session
from tests.league import generate_dirty_league
from tests.support import get_test_data_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Tests run many tiny queries, which finish before the optimizing JIT would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def start_jobs(spark):
    """Yield a function that submits jobs to a thread pool and returns their futures by job name."""
    pool = ThreadPoolExecutor(6)

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    yield lambda data_dir, *job_names: {
        name: pool.submit(run_job, name, data_dir) for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the formatted query plan of every DataFrame written during the test."""
    plans, original_write = [], DataFrame.write.fget

    def write_spy(df):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return plans


@pytest.fixture(scope="session")
def league_tables():
    return generate_dirty_league()


@pytest.fixture(scope="session")
def league(league_tables, tmp_path_factory):
    """Return the data directory of a small league with dirty data and edge cases."""
    return write_inputs(tmp_path_factory.mktemp("league"), **league_tables)


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    """Return a data directory in which every table is empty."""
    return write_inputs(tmp_path_factory.mktemp("no_rows"))


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def league_features(spark, league):
    return build_features(spark, league)


@pytest.fixture(scope="session")
def medium_features(spark, medium_data):
    return build_features(spark, medium_data)
