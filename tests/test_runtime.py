from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.runtime.parallel import run_parallel
from tallyhouse.runtime.scratch import ScratchSpace, get_shared_folder


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_fake_session("yarn", "hdfs:///shared")).path
        == "hdfs:///shared"
    )


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", None))
    assert Path(get_shared_folder(make_fake_session("local[2]", None)).path).is_dir()


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(KeyError), ScratchSpace(spark, "test") as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        raise KeyError
    scratch_dir = Path(urlparse(scratch.folder.path).path)
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_failing_parallel_step_does_not_cancel_other_steps(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
