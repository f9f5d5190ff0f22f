"""Read image datasets in which each file is labelled by its parent folder."""

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode

from larkspur.functions.strings import parent_folder
from larkspur.plans.workspace import new_scratch_path
from larkspur.sources.folders import (
    copy_file,
    find_hidden_paths,
    qualified_uri,
    without_wildcards,
)

_MAX_HIDDEN_PATHS = 10_000


def read_image_folders(spark: SparkSession, root: str) -> DataFrame:
    """Decode every file under `root` on the executors.

    The columns are `origin` (the path relative to `root`), `label`, `height`, `width`, `n_channels`, `pixel_mode` and
    `pixels` (row-major, BGR). A file that cannot be decoded has dimensions of -1 and no pixels.

    Spark skips names that start with '.' or '_', so hidden folders are passed to the reader explicitly and hidden
    files are read from copies in the shared scratch folder. More than 10,000 hidden paths raise an error.
    """
    hidden_folders, hidden_files = find_hidden_paths(spark, root, _MAX_HIDDEN_PATHS)
    images = _decode_images(spark, root, hidden_folders)
    if hidden_files:
        staging_path = new_scratch_path(spark, "hidden-images")
        root_path = _plain_path(spark, root)
        for file in hidden_files:
            copy_file(
                spark,
                file,
                staging_path + file.split(root_path, 1)[1].replace("/", "/x"),
            )
        staged_images = _decode_images(spark, staging_path, [])
        images = images.union(
            staged_images.withColumn("origin", regexp_replace("origin", "(^|/)x", "$1"))
        )
    return images.select(
        "origin",
        parent_folder(col("origin")).alias("label"),
        "height",
        "width",
        col("nChannels").alias("n_channels"),
        col("mode").alias("pixel_mode"),
        col("data").alias("pixels"),
    )


def _decode_images(spark: SparkSession, root: str, subfolders: list[str]) -> DataFrame:
    paths = list(map(without_wildcards, [root, *subfolders]))
    images = (
        spark.read.format("image")
        .option("recursiveFileLookup", True)
        .load(paths)
        .select("image.*")
    )
    # Spark reports file paths as URIs. Escape literal plus signs, which `url_decode` would turn into spaces.
    path = url_decode(
        replace(
            regexp_replace("origin", r"\A[^:/]+:(//[^/]*)?", ""), lit("+"), lit("%2B")
        )
    )
    return images.withColumn(
        "origin", substr(path, lit(len(_plain_path(spark, root)) + 2))
    )


def _plain_path(spark: SparkSession, folder: str) -> str:
    return unquote(urlparse(qualified_uri(spark, folder)).path).rstrip("/")
