import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from roadwatch.schema import REPORT_SCHEMA
from roadwatch.session import build_session

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the package from the repository.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")

TABLES = ["position_reports", "report_lines", "speed_zones"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadwatch-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="roadwatch-test-")


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    """Rows as a multiset, NaN equal to NaN and doubles to nine digits."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def same_as_sql(df, con, sql):
    got = bag(tuple(r) for r in df.collect())
    exp = bag(con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql}) q").fetchall())
    assert got == exp, (list((got - exp).elements())[:5], list((exp - got).elements())[:5])
    return sum(got.values())


def reports_df(spark, rows):
    """A position-report table from tuples (time, vid, spd, xway, lane, dir, seg, pos)."""
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def rows_shuffled(df):
    """Collect a query and count the rows that its shuffles wrote."""
    execution = df._jdf.queryExecution()
    df._jdf.collectToPython()
    return rows_written_by_shuffles(execution.executedPlan())


def rows_written_by_shuffles(plan):
    """The same of a physical plan that has run."""
    todo, written = [plan], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            if kind == "ShuffleExchangeExec":
                written += node.metrics().apply("shuffleRecordsWritten").value()
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return written
