"""Utilities for running this package's code on executors and running Spark jobs concurrently."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from panelcast.sources.files import create_file_atomically
from panelcast.sources.scratch import create_scratch_dir

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_NUM_THREADS = 5

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(files(__package__), __package__):
                archive.writestr(name, source)
        zip_path = (
            f"{create_scratch_dir(spark, 'code')}/{__package__}-for-executors.zip"
        )
        create_file_atomically(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


@cache
def settle_worker() -> None:
    """Tune garbage collection and memory allocation, once per Python worker.

    Spark runs the garbage collector after every task. Freezing existing objects avoids rescanning
    imported modules, which would take longer than a short task.
    """
    gc.freeze()
    # Freeing a buffer this large raises glibc's mmap threshold, so smaller allocations reuse heap memory.
    np.empty(30 * 2**20, dtype=np.uint8)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    num_threads: int = DEFAULT_NUM_THREADS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(num_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
