"""The checkpoint folder must be one that all machines share."""

from types import SimpleNamespace

import pytest

from shelfmark.session import checkpoint_dir


def test_a_cluster_needs_a_shared_checkpoint_folder():
    on_cluster = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(on_cluster)


def test_the_configured_folder_is_used(tmp_path):
    used = []
    on_cluster = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=SimpleNamespace(master="yarn", setCheckpointDir=used.append))
    assert checkpoint_dir(on_cluster) == str(tmp_path) and used == [str(tmp_path)]
