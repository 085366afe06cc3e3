from unittest.mock import Mock

import pytest

from meterloom.storage import shared_root


def mock_cluster_session(conf: dict) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_root_uses_configured_checkpoint_dir_on_cluster():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_root(session) == "hdfs:///shared"


def test_shared_root_raises_without_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_cluster_session({}))
