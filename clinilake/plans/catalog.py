"""Name -> job lookup used by the command line and the test suite."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clinilake.plans import jobs, runs
from clinilake.streaming import jobs as streaming_jobs

#: ``job(spark, source_dir)``; jobs that store tables also take root, target, run_id and rate by name.
Job = Callable[..., DataFrame]


def _public_jobs(module) -> dict[str, Job]:
    out = {}
    for name, fn in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        needed = [p.name for p in params if p.default is p.empty and p.kind is not p.VAR_KEYWORD]
        if needed == ["spark", "source_dir"]:
            out[name] = fn
    return out


JOBS: dict[str, Job] = {**_public_jobs(jobs), **_public_jobs(runs), **_public_jobs(streaming_jobs)}
