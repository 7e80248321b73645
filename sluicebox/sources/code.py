"""Distribute this package to the executors."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from sluicebox.sources.files import Location
from sluicebox.sources.scratch import scratch_folder

_distributed_to: WeakSet = WeakSet()
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package as a zip so Python workers can import it without installing it."""
    with _distribution_lock:
        if spark.sparkContext in _distributed_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, module in _iter_modules(files("sluicebox"), "sluicebox"):
                archive.writestr(name, module.read_bytes())
        target = (
            Location(spark, scratch_folder(spark, "code")) / "sluicebox-workers.zip"
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.qualified().path)
        _distributed_to.add(spark.sparkContext)


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
