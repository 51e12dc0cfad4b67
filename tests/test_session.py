"""Test that config overrides are reverted and executors do not need the package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from frostline.operators import fold, smoothing, timers
from frostline.plans.transforms.custom import classify_jump
from frostline.session import overridden, run_concurrently
from frostline.streaming.wall_clock import SensorTimer


def test_overridden_config_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overridden(
        spark, {"spark.sql.shuffle.partitions": 1, "new": 2}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_completes_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [
                lambda: completed.append("first"),
                lambda: 1 / 0,
                lambda: completed.append("x"),
            ],
        )
    assert completed == ["first", "x"]


def test_task_code_unpickles_without_package_installed():
    task_code = [
        timers._mark_uncancelled_timers,
        smoothing._prefix_scan,
        fold._as_list,
        classify_jump,
        SensorTimer(1),
    ]
    script = "import pickle, sys; sys.modules['frostline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task_code), check=True
    )
