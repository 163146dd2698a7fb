"""Batch inference with user-supplied text encoders and pair scorers.

Models are passed as loader functions. The loader is called once per task, so the weights are never serialized
with the job, and the loaded model then processes the texts in batches.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column
from tabloom.search.results import PairScorer

Encoder = Callable[[Sequence[str]], np.ndarray]
PairModel = Callable[[Sequence[tuple[str, str]]], Sequence[float]]


def hashing_encoder(dimensions: int = 64) -> Encoder:
    """Return a feature-hashing encoder (no weights needed) that counts lowercased words by CRC-32 modulo ``dimensions``."""

    def encode(texts: Sequence[str]) -> np.ndarray:
        tokenized = (re.findall(r"\w+", text.lower()) for text in texts)
        hashed = (
            [zlib.crc32(word.encode()) % dimensions for word in words]
            for words in tokenized
        )
        return np.array(
            [
                np.bincount(np.array(indices, int), minlength=dimensions)
                for indices in hashed
            ]
        )

    return encode


def embed_text(
    text: ColumnLike,
    load_encoder: Callable[[], Encoder] = hashing_encoder,
    prefix: str | Column = "",
    batch_size: int = 32,
    expected_dim: int | None = None,
) -> Column:
    """Return the L2-normalized embedding of ``prefix`` followed by the text, treating null as an empty string.

    If ``expected_dim`` is set, vectors of any other dimension fail the job.
    """

    @F.pandas_udf("array<double>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = load_encoder()
        for texts in batches:
            vectors = np.vstack(
                [encode(list(batch)) for batch in batched(texts, batch_size)]
            ).astype(float)
            if expected_dim not in (None, vectors.shape[1]):
                raise ValueError(
                    f"The encoder's vectors have a width of {vectors.shape[1]}, not {expected_dim}"
                )
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pd.Series(list(vectors / np.where(norms > 0, norms, 1)))

    return embed(F.concat_ws("", F.lit(prefix), column(text)))


def get_embedding_dim(
    spark: SparkSession, load_encoder: Callable[[], Encoder], text: str
) -> int:
    """Return the embedding dimension by encoding ``text`` on an executor, since the driver may not have the model."""
    return (
        spark.range(1, numPartitions=1)
        .select(F.size(embed_text(F.lit(text), load_encoder)))
        .first()[0]
    )


def make_pair_scorer(
    load_model: Callable[[], PairModel], batch_size: int = 32
) -> PairScorer:
    """Create a reranking UDF from a model that scores question-passage pairs, such as a cross-encoder."""

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        predict = load_model()
        for questions, passages in batches:
            pairs = zip(questions.fillna(""), passages.fillna(""))
            scores = [
                value
                for batch in batched(pairs, batch_size)
                for value in predict(list(batch))
            ]
            yield pd.Series(scores, dtype=float)

    return score


def onnx_cross_encoder(
    model_dir: str, max_tokens: int = 512, windowed: bool = True
) -> PairModel:
    """Load a pretrained cross-encoder from ``model.onnx`` and ``tokenizer.json`` in a folder on every executor."""
    file_contents = (
        Path(model_dir, name).read_bytes() for name in ("model.onnx", "tokenizer.json")
    )
    return load_cross_encoder(*file_contents, max_tokens, windowed)


def load_cross_encoder(
    model: bytes, tokenizer_json: bytes, max_tokens: int = 512, windowed: bool = True
) -> PairModel:
    """Load a cross-encoder from the contents of its ONNX and tokenizer files.

    A pair longer than ``max_tokens`` is split into overlapping windows and gets the maximum window score. If
    ``windowed`` is false, the tokenizer truncates it instead. Requires the optional packages onnxruntime and tokenizers.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json.decode())
    tokenizer.enable_truncation(max_tokens, stride=max_tokens // 8 if windowed else 0)
    tokenizer.enable_padding(**(tokenizer.padding or {}))
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model, options)
    encoding_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def score_windows(windows: Sequence) -> np.ndarray:
        input_names = [model_input.name for model_input in session.get_inputs()]
        inputs = {
            name: np.array(
                [getattr(window, encoding_attrs[name]) for window in windows], np.int64
            )
            for name in input_names
        }
        return session.run(None, inputs)[0].reshape(len(windows), -1)[:, -1]

    def predict(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
        pair_windows = [
            [encoding, *(encoding.overflowing if windowed else ())]
            for encoding in tokenizer.encode_batch(pairs)
        ]
        scores = np.concatenate(
            [
                score_windows(windows)
                for windows in batched(chain(*pair_windows), len(pairs))
            ]
        )
        return np.maximum.reduceat(scores, np.cumsum([0, *map(len, pair_windows[:-1])]))

    return predict
