import math
import struct

import numpy as np
import pytest

from larkspur.images import jobs, stages
from larkspur.images.pixels import ThumbnailTransformer, channel_means
from larkspur.plans.bounded import inline_table
from larkspur.sources.images import read_image_folders
from larkspur.sources.tables import load_table, read_table
from larkspur.sources.vectors import read_vectors
from tests.support import assert_rows, collect_rows

NOISE_IMAGE = np.random.default_rng(0).integers(256, size=(100, 100, 3), dtype=np.uint8)
RED_IMAGE = np.tile(np.array([0, 0, 255], np.uint8), (100, 100, 1))


@pytest.fixture
def pictures(spark):
    rows = [
        ("a/noise/1", 100, 100, 3, NOISE_IMAGE.tobytes()),
        ("a/Röd 2/2", 100, 100, 3, RED_IMAGE.tobytes()),
        ("a/cut/3", 100, 100, 3, NOISE_IMAGE.tobytes()[:-1]),
        ("a/grey/4", 100, 100, 1, bytes(10_000)),
        ("a/broken/5", -1, -1, -1, b""),
    ]
    return inline_table(
        spark,
        rows,
        "origin string, height int, width int, n_channels int, pixels binary",
    )


def reference_downsample(plane):
    def lanczos_kernel(x):
        return (
            3 * math.sin(math.pi * x) * math.sin(math.pi * x / 3) / (math.pi * x) ** 2
            if abs(x) < 3
            else 0
        )

    weights = [
        [lanczos_kernel((j - 2 * i - 0.5) / 2) for j in range(100)] for i in range(50)
    ]
    for _ in range(2):
        plane = np.array([np.average(plane, 0, row) for row in weights]).T
    return np.floor(plane + 0.500001).clip(0, 255).astype(int)


def test_grey_vectors(pictures):
    grey = reference_downsample(
        (NOISE_IMAGE.astype(int) @ [114, 587, 299] + 500) // 1000
    )
    normalized = (grey - grey.min()) * 255 / np.ptp(grey)
    expected = [
        ("a/noise/1", "noise", normalized.ravel().tolist()),
        ("a/Röd 2/2", "Röd 2", [76.0] * 2500),
    ]
    assert_rows(ThumbnailTransformer().grey_vectors(pictures), expected, tolerance=0)


def test_colour_thumbnails(pictures):
    planes = [reference_downsample(NOISE_IMAGE[:, :, channel]) for channel in (2, 1, 0)]
    normalized = np.stack(
        [(plane - plane.min()) * 255 // np.ptp(plane) for plane in planes], axis=2
    )
    expected = [
        ("noise", normalized.astype(np.uint8).tobytes()),
        ("Röd 2", b"\xff\x00\x00" * 2500),
    ]
    assert_rows(
        ThumbnailTransformer().colour_images(pictures).select("label", "rgb"), expected
    )


def test_thumbnails_are_stored_by_label(spark, tiny_data, tmp_path):
    thumbnails_df = jobs.image_colour_preprocess(spark, tiny_data, str(tmp_path))
    stored_df = read_table(spark, str(tmp_path / "thumbnails")).where(
        "height = 50 AND width = 50"
    )
    assert_rows(stored_df.select(thumbnails_df.columns), collect_rows(thumbnails_df))


def test_reads_nested_folders_and_paths_with_special_characters(spark, tmp_path):
    bitmap = (
        b"BM"
        + struct.pack("<IIIIiiHH", 66, 0, 54, 40, 4, 1, 1, 24)
        + bytes(24)
        + bytes([10, 20, 250] * 4)
    )
    root = tmp_path / "all photos"
    for name, content in {
        "Pâle + 5%/a b.bmp": bitmap,
        "deep/junk/c.jpg": b"made up: no image",
    }.items():
        (root / name).parent.mkdir(parents=True)
        (root / name).write_bytes(content)
    expected = [
        ("Pâle + 5%/a b.bmp", "Pâle + 5%", True, 1, 4, 3, 10.0, 20.0, 250.0),
        ("deep/junk/c.jpg", "junk", False, *[None] * 6),
    ]
    assert_rows(channel_means(read_image_folders(spark, str(root))), expected)


def test_pca_variances_match_exact_eigenvalues(spark, large_data, tmp_path):
    reduced = jobs.image_pca_reduction(spark, large_data, str(tmp_path))
    assert_rows(
        read_vectors(spark, str(tmp_path / "reduced"), ["origin"]),
        collect_rows(reduced.select("label", "features", "origin")),
        0,
    )
    vectors = (
        ThumbnailTransformer()
        .grey_vectors(load_table(spark, large_data, "fruit_images"))
        .toPandas()
        .sort_values("origin")
    )
    centred = np.stack(vectors.features) - np.stack(vectors.features).mean(axis=0)
    exact_variances = np.linalg.eigvalsh(centred @ centred.T)[:-101:-1] / len(centred)
    reduced = reduced.toPandas().sort_values("origin")
    scores = np.stack(reduced.features)
    assert np.allclose(reduced.centred_norm, np.linalg.norm(centred, axis=1))
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-8)
    assert (np.diff(scores.var(axis=0)) <= 0).all()
    assert scores.var(axis=0)[:10] == pytest.approx(exact_variances[:10], rel=1e-4)
    assert scores.var(axis=0).sum() == pytest.approx(exact_variances.sum(), rel=1e-3)


def test_completed_run_is_not_resumed(pictures, tmp_path):
    copies_df = pictures.selectExpr(
        "concat(origin, 'b') AS origin", *pictures.columns[1:]
    )
    assert (
        stages.run_all(pictures, str(tmp_path))
        .where("role = 'train' AND test_accuracy IS NULL")
        .count()
        == 2
    )
    assert stages.run_all(pictures.union(copies_df), str(tmp_path)).count() == 4


def test_random_forest_job_resumes_and_predicts_labels(spark, large_data, tmp_path):
    stages.preprocess(
        load_table(spark, large_data, "fruit_images"), str(tmp_path / "vectors")
    )
    (tmp_path / "reduced" / "v00001" / "_temporary").mkdir(parents=True)
    rows = jobs.image_forest_classification(spark, large_data, str(tmp_path)).toPandas()
    test_rows = rows[rows.role == "test"]
    accuracy = (test_rows.label == test_rows.predicted_label).mean()
    assert [folder.name for folder in (tmp_path / "vectors").iterdir()] == ["v00001"]
    assert rows.origin.is_unique
    assert len(test_rows) == len(rows) * 2 // 5
    assert np.allclose(rows.test_accuracy, accuracy)
    assert accuracy >= 0.5
    labels_by_frequency = sorted(
        set(rows.label), key=lambda label: (-(rows.label == label).sum(), label)
    )
    assert (rows.label_index == rows.label.map(labels_by_frequency.index)).all()
    stored_df = read_vectors(
        spark,
        str(tmp_path / f"predictions-accuracy={accuracy:.2f}"),
        ["predicted_label"],
    )
    assert stored_df.count() == len(test_rows)


def test_reads_paths_spark_treats_as_hidden(spark, tmp_path):
    origins = ["plain/a", "_misc [1]/b", "_misc [1]/.inner/c", "plain/_d", ".dot/.e"]
    for origin in origins:
        (tmp_path / origin).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / origin).write_bytes(b"no picture")
    images_df = read_image_folders(spark, str(tmp_path)).select(
        "origin", "label", "height"
    )
    assert_rows(images_df, [(origin, origin.split("/")[-2], -1) for origin in origins])
