from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from marketlens.workspace import checkpoint, materialize, shared_folder


def session_without_checkpoints(master, configured_dir=None):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_checkpoint_directory_is_set_from_session_config():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("save", [checkpoint, materialize])
def test_intermediate_results_are_written_to_shared_directory(spark, save):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    saved_df = save(spark.range(5))
    assert set(shared_dir.iterdir()) - existing_paths
    assert saved_df.count() == 5
