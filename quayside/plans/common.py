"""Shared job plumbing: reading extracts and opening a run's warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quayside.session import new_run_folder, pin_utc
from quayside.sources.terminal import Terminal
from quayside.sources.warehouse import Warehouse


def open_run(spark: SparkSession, job: str, schema: str | None = None) -> Warehouse:
    """The warehouse in the catalog's ``schema``, where tables keep their names
    from run to run and a rerun replaces them; without it, a fresh one for this
    run, stored below the session's shared folder."""
    pin_utc(spark)
    if schema:
        return Warehouse(spark, schema)
    return Warehouse(spark, f"{job}_{uuid.uuid4().hex}", new_run_folder(spark, job))


def read_terminal(spark: SparkSession, source: str) -> Terminal:
    pin_utc(spark)
    return Terminal.read(spark, source)


Item, Result = TypeVar("Item"), TypeVar("Result")


def side_by_side(work: Callable[[Item], Result], items: Iterable[Item], at_once: int = 4) -> list[Result]:
    """The results of ``work`` for all items, in their order. Up to ``at_once``
    items have their Spark jobs running at the same time, so that small tables
    don't wait for large ones. A failure is raised when all items are done."""
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(work), item) for item in items]
    return [job.result() for job in running]
