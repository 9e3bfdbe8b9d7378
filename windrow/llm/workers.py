"""Configure a Spark session's Python workers to run the operators."""

from functools import cache
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame

BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_python_workers(df: DataFrame) -> DataFrame:
    """Ship this package to the workers, default the Arrow batch size to about 2 MB, and return ``df`` unchanged.

    Call this before applying a UDF, which captures its Python file dependencies at that point.
    An explicitly configured batch size is preserved. Spark reads the setting at execution time, so it must stay set.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)
    return df


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship the sources to the executors once. If the package is not a directory, ``--py-files`` already shipped it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-sources.zip"
    )
    archive_path.parent.mkdir(exist_ok=True)
    with ZipFile(archive_path, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    context.addPyFile(str(archive_path))
