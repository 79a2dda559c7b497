"""Make this library importable on a cluster's Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import lotline
from lotline.sources.files import Files
from lotline.sources.scratch import checkpoint_root

_ARCHIVE = "lotline-workers.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors, once per application.

    The archive is stored in the shared checkpoint directory so executors added later can fetch it.
    """
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(lotline.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark has already distributed.
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    files = Files(spark)
    archive_path = (
        f"{files.new_folder(checkpoint_root(spark), 'lotline-code').path}/{_ARCHIVE}"
    )
    files.create(archive_path, buffer.getvalue())
    sc.addPyFile(files.qualified(archive_path))
