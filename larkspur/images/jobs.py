"""Jobs for the decoded fruit images in a data directory. Each image is labelled by its parent directory."""

from pyspark.sql import DataFrame, SparkSession

from larkspur.images import stages
from larkspur.images.pixels import ThumbnailTransformer
from larkspur.plans.workspace import new_scratch_path, materialize
from larkspur.sources.tables import load_table, write_table


def _load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fruit_images")


def image_preprocess(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each image to 2,500 contrast-stretched greyscale values and write them as text to `vectors` by label."""
    return stages.preprocess(
        _load_images(spark, data_dir),
        f"{output or new_scratch_path(spark, 'images')}/vectors",
    )


def image_colour_preprocess(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downscale images by half, contrast-stretch each colour channel, and write `thumbnails` partitioned by label."""
    thumbnails = materialize(
        ThumbnailTransformer().colour_images(_load_images(spark, data_dir))
    )
    write_table(
        thumbnails,
        f"{output or new_scratch_path(spark, 'images')}/thumbnails",
        partition_by=["label"],
    )
    return thumbnails.select("origin", "label", "rgb")


def image_pca_reduction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the greyscale `vectors`, read them back, and write their first 100 principal components to `reduced`."""
    output = output or new_scratch_path(spark, "images")
    image_preprocess(spark, data_dir, output)
    return stages.reduce_vectors(spark, f"{output}/vectors", f"{output}/reduced")


def image_forest_classification(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess the images, apply PCA and train a random forest classifier. Interrupted runs resume on rerun."""
    return stages.run_all(
        _load_images(spark, data_dir), output or new_scratch_path(spark, "images")
    )
