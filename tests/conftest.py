from __future__ import annotations

import os
import re
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from strata.operators.tables import TableStore
from strata.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="strata-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture
def store(spark, scratch, request):
    """A table store with its own root and layer prefix for one test."""
    name = re.sub(r"[^0-9A-Za-z_]+", "_", request.node.name)[:40]
    root = tempfile.mkdtemp(prefix="store-", dir=scratch)
    return TableStore(spark, root=root, prefix=f"t_{name}_")
