"""Where jobs keep their tables, told from stand-ins for sessions on different clusters."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from paddock.session import work_root

DEFAULT = f"file:{Path.cwd()}/spark-warehouse"


def session(master, **conf):
    settings = {k.replace("_", "."): v for k, v in conf.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                           sparkContext=SimpleNamespace(master=master))


def test_a_cluster_needs_a_shared_folder():
    assert work_root(session("spark://host:7077", spark_checkpoint_dir="/shared/", spark_sql_warehouse_dir=DEFAULT)) == "/shared"
    assert work_root(session("spark://host:7077", spark_sql_warehouse_dir="hdfs:/warehouse")) == "hdfs:/warehouse"
    assert work_root(session("local[4]", spark_sql_warehouse_dir=DEFAULT)) == DEFAULT
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session("spark://host:7077", spark_sql_warehouse_dir=DEFAULT))
