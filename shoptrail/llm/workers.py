"""Set up Python workers to run the library's code."""

import io
import os
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail.sources import filesystem
from shoptrail.sources.scratch import get_checkpoint_dir

# Keep batches small: the JVM and the Python worker hold several off-heap copies of each one.
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library to current and future executors, unless it was imported from an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        path = f"{filesystem.ManagedDirectory(spark, get_checkpoint_dir(spark)).path}/shoptrail-library.zip"
        filesystem.write_bytes(spark, path, _zip_package())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return a vocabulary file's path; ``folder`` defaults to the ``TOKENIZER_DIR`` env variable.

    Only the driver needs the file, because its content is serialized with the tasks.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)
