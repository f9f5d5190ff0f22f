"""Text embeddings from a user-supplied pretrained encoder."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from larkspur.functions.arithmetic import as_column
from larkspur.plans.matrices import ragged_to_arrow

MAX_MODEL_BYTES = 1024**3


class ModelInput(NamedTuple):
    """Token IDs and a mask that is 1 for special tokens, such as the start and end of a sequence."""

    ids: Sequence[int]
    markers: Sequence[int]


class Encoder(Protocol):
    def windows(self, texts: Sequence[str], max_tokens: int) -> list[list[ModelInput]]:
        """Tokenize each text and split it into consecutive model inputs of at most `max_tokens`."""

    def states(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        """Return the hidden state at every position of a padded batch."""


class OnnxEncoder:
    """A transformer exported to ONNX, with its `tokenizer.json`. Requires the `encoders` extra on the executors."""

    def __init__(self, model: bytes, tokenizer: bytes) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            model, options, providers=["CPUExecutionProvider"]
        )
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def windows(self, texts: Sequence[str], max_tokens: int) -> list[list[ModelInput]]:
        max_text_tokens = max_tokens - self.tokenizer.num_special_tokens_to_add(False)
        inputs = []
        for text in texts:
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(max_text_tokens)
            processed = self.tokenizer.post_process(encoding)
            inputs.append(
                [
                    ModelInput(enc.ids, enc.special_tokens_mask)
                    for enc in (processed, *processed.overflowing)
                ]
            )
        return inputs

    def states(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask,
            "token_type_ids": np.zeros_like(input_ids),
        }
        return self.session.run(
            None, {spec.name: inputs[spec.name] for spec in self.session.get_inputs()}
        )[0]


def onnx_encoder(
    spark: SparkSession, model_path: str, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast the model and tokenizer files and return a factory that loads the encoder on an executor."""

    def read_bytes(path: str) -> bytes:
        file = (
            spark.read.format("binaryFile")
            .load(path)
            .where(f"length <= {MAX_MODEL_BYTES}")
            .first()
        )
        if file is None:
            raise ValueError(f"{path} is empty or larger than {MAX_MODEL_BYTES} bytes")
        return bytes(file.content)

    broadcast_files = spark.sparkContext.broadcast(
        (read_bytes(model_path), read_bytes(tokenizer_path))
    )
    return lambda: OnnxEncoder(*broadcast_files.value)


def encode(
    text: Column | str,
    load_encoder: Callable[[], Encoder],
    max_tokens: int = 64,
    batch_size: int = 32,
) -> Column:
    """Return a struct of the text's `n_tokens` and its mean-pooled `vector`, which is empty if there are no tokens.

    The encoder is loaded once per task. Texts longer than `max_tokens` are split into several inputs and pooled
    over all of them. Padding and special tokens are excluded from both the count and the mean.
    """

    @arrow_udf("n_tokens int, vector array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or load_encoder()
            counts, vectors = _mean_pool_states(
                encoder, encoder.windows(texts.to_pylist(), max_tokens), batch_size
            )
            yield pa.StructArray.from_arrays(
                [counts, ragged_to_arrow(vectors)], names=["n_tokens", "vector"]
            )

    return embed(coalesce(as_column(text), lit("")))


def _mean_pool_states(
    encoder: Encoder, texts: list[list[ModelInput]], batch_size: int
) -> tuple[np.ndarray, list]:
    # Batch inputs of similar length together to minimize padding.
    inputs = [
        (row, *window)
        for row, windows in enumerate(texts)
        for window in windows
        if not all(window.markers)
    ]
    inputs.sort(key=lambda entry: len(entry[1]))
    counts = np.zeros(len(texts), np.int32)
    sums = [0.0] * len(texts)
    for start in range(0, len(inputs), batch_size):
        rows, windows, special_token_masks = zip(*inputs[start : start + batch_size])
        mask = np.arange(len(windows[-1])) < np.array(
            [[len(window)] for window in windows]
        )
        ids = np.zeros(mask.shape, np.int64)
        pooling_mask = mask.copy()
        ids[mask], pooling_mask[mask] = (
            np.concatenate(windows),
            np.concatenate(special_token_masks) == 0,
        )
        totals = encoder.states(ids, mask.astype(np.int64)).sum(
            axis=1, where=pooling_mask[:, :, None], dtype=float
        )
        for row, n_tokens, total in zip(rows, pooling_mask.sum(axis=1), totals):
            counts[row] += n_tokens
            sums[row] += total
    return counts, [
        total / count if count else np.zeros(0) for total, count in zip(sums, counts)
    ]
