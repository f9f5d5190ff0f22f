"""Image resizing and contrast stretching. Decoded pixels are row-major BGR, one byte per channel."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from larkspur.functions.strings import parent_folder
from larkspur.plans.layout import spread
from larkspur.plans.matrices import map_batches

# BGR-to-greyscale luma weights, in thousandths (ITU-R BT.601).
GREY_WEIGHTS = (114, 587, 299)

_IMAGES_PER_BATCH = 32


def channel_means(images: DataFrame) -> DataFrame:
    """Return each file's `readable` flag, dimensions and channel means. Greyscale images have three equal means."""

    @arrow_udf("array<double>")
    def channel_means_udf(pixels: pa.Array, channels: pa.Array) -> pa.Array:
        def compute_means(image: bytes, n_channels: int) -> list[float] | None:
            if n_channels < 1 or not image:
                return None
            planes = np.frombuffer(image, np.uint8).reshape(-1, n_channels).T
            return [planes[min(channel, n_channels - 1)].mean() for channel in range(3)]

        return pa.array(
            list(map(compute_means, pixels.to_pylist(), channels.to_pylist())),
            pa.list_(pa.float64()),
        )

    return images.withColumn(
        "means", channel_means_udf("pixels", "n_channels")
    ).selectExpr(
        "origin",
        "label",
        "height > 0 AS readable",
        *(
            f"IF(height > 0, {dim}, NULL) AS {dim}"
            for dim in ("height", "width", "n_channels")
        ),
        *(
            f"means[{i}] AS mean_{colour}"
            for i, colour in enumerate(("blue", "green", "red"))
        ),
    )


def lanczos_weights(source_size: int, target_size: int) -> np.ndarray:
    """Return the Lanczos-3 resampling matrix for one axis. The kernel is widened when downsampling."""
    scale = source_size / target_size
    offsets = (
        np.arange(source_size) + 0.5 - (np.arange(target_size)[:, None] + 0.5) * scale
    ) / max(scale, 1)
    weights = np.where(np.abs(offsets) < 3, np.sinc(offsets) * np.sinc(offsets / 3), 0)
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ThumbnailTransformer:
    """Downsamples `height` by `width` colour images by `factor` and stretches their contrast to [0, 255]."""

    height: int = 100
    width: int = 100
    factor: int = 2

    @property
    def shape(self) -> tuple[int, int]:
        return self.height // self.factor, self.width // self.factor

    def grey_vectors(self, images: DataFrame) -> DataFrame:
        """Return `origin`, `label` and unrounded greyscale values as `features`. Images of other sizes are skipped."""

        def extract_features(batch: np.ndarray) -> np.ndarray:
            grey = np.floor((batch @ np.array(GREY_WEIGHTS, float) + 500) / 1000)
            return _stretch_contrast(self._resize(grey)).reshape(len(batch), -1)

        features = map_batches(
            extract_features,
            "pixels",
            most_rows=_IMAGES_PER_BATCH,
            convert=self._decode,
        )
        return self._usable(images).select(
            "origin", "label", features.alias("features")
        )

    def colour_images(self, images: DataFrame) -> DataFrame:
        """Return `origin`, `label`, the new dimensions and the `rgb` bytes, with contrast stretched per channel."""

        @arrow_udf("binary")
        def thumbnail_udf(pixels: pa.Array) -> pa.Array:
            thumbnails = []
            for image in self._decode(pixels):
                planes = _stretch_contrast(
                    self._resize(
                        image.transpose(2, 0, 1)[::-1].astype(float, order="C")
                    )
                )
                thumbnails.append(planes.astype(np.uint8).transpose(1, 2, 0).tobytes())
            return pa.array(thumbnails, pa.binary())

        height, width = map(lit, self.shape)
        columns = (
            height.alias("height"),
            width.alias("width"),
            thumbnail_udf("pixels").alias("rgb"),
        )
        return self._usable(images).select("origin", "label", *columns)

    def _usable(self, images: DataFrame) -> DataFrame:
        shape_filter = (
            f"height = {self.height} AND width = {self.width} AND n_channels = 3"
        )
        valid_df = images.where(
            f"{shape_filter} AND length(pixels) = {3 * self.height * self.width}"
        )
        return spread(
            valid_df.select("origin", parent_folder("origin").alias("label"), "pixels"),
            "origin",
        )

    def _decode(self, pixels: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(pixels.to_pylist()), np.uint8).reshape(
            -1, self.height, self.width, 3
        )

    def _resize(self, planes: np.ndarray) -> np.ndarray:
        y_weights = lanczos_weights(self.height, self.shape[0])
        x_weights = lanczos_weights(self.width, self.shape[1])
        # The 1e-6 epsilon makes exact halves round up regardless of floating-point summation order.
        return np.floor(y_weights @ planes @ x_weights.T + 0.500001).clip(0, 255)


def _stretch_contrast(planes: np.ndarray) -> np.ndarray:
    """Min-max scale each plane to [0, 255], leaving constant planes unchanged."""
    min_value = planes.min(axis=(-2, -1), keepdims=True)
    value_range = planes.max(axis=(-2, -1), keepdims=True) - min_value
    return np.where(
        value_range > 0, (planes - min_value) * 255 / np.maximum(value_range, 1), planes
    )
