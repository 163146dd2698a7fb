"""Language identification with string kernels.

The similarity of two texts is the number of character n-grams, of every length up to ``max_order``, that they have
in common: the blended-spectrum presence kernel, normalised to 1 for identical texts. One-vs-rest kernel ridge
regression is fitted on the kernel values at a few landmark texts (the Nystroem method). The landmark coefficients
are then reduced to one weight per n-gram and language, so scoring a batch is a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column, constant
from tabloom.llm.batches import iter_text_chunks, flatten_to_bytes
from tabloom.llm.columns import deterministic_uniform, sanitize_text
from tabloom.llm.gram import compute_gram_matrix
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import collect_bounded, ensure_parallelism

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500
TEXTS_PER_MATMUL = 128
# Odd 32-bit multipliers for hashing n-grams.
ROLLING_FACTOR = np.uint32(0x85EBCA6B)
SPREADING_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramPresenceKernel:
    """Hashes the n-grams of lowercased text, padded with a space at each end, into ``2 ** bits`` buckets."""

    max_order: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix indicating which hashed n-grams occur in each text."""
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
        code_points = np.frombuffer(
            flatten_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        lengths = pc.utf8_length(padded).to_numpy()
        row_offsets = np.repeat(np.arange(len(texts)) << self.bits, lengths)
        text_ends = np.cumsum(lengths)
        present = np.zeros((len(texts) << self.bits) + 1, bool)
        ngram_hashes = np.ones(len(code_points), np.uint32)
        for offset in range(min(self.max_order, len(code_points))):
            if offset:
                # At this order and above, n-grams starting here cross into the next text; map them to the sentinel slot.
                row_offsets[np.maximum(text_ends - offset, text_ends - lengths)] = len(
                    present
                )
            ngram_hashes = (
                ngram_hashes[: len(code_points) - offset] * ROLLING_FACTOR
                + code_points[offset:]
            )
            present.put(
                row_offsets[: len(ngram_hashes)]
                + (ngram_hashes * SPREADING_FACTOR >> (32 - self.bits)),
                True,
                mode="clip",
            )
        return present[:-1].reshape(len(texts), 1 << self.bits)

    def products(self, texts: pa.Array, columns: np.ndarray) -> np.ndarray:
        """Multiply each text's normalised presence vector by ``columns``, a matrix with one row per hash bucket."""
        results = []
        for chunk in iter_text_chunks(texts, max_rows=TEXTS_PER_MATMUL):
            present = self.presence(chunk)
            results.append(
                present.astype(columns.dtype)
                @ columns
                / _compute_row_norms(present)[:, None]
            )
        return np.vstack(results)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: its languages in code point order, and a column of n-gram weights for each."""

    kernel: NgramPresenceKernel
    languages: list[str]
    weights: np.ndarray

    def identify(self, text: ColumnLike) -> Column:
        """Return a struct of the ``language`` predicted for the full text and its ``score`` from 0 to 1.

        Ties resolve to the first language. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED_LANGUAGE).alias("language"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("struct<language: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            scores = self.kernel.products(texts, self.weights)
            fields = [
                pa.array(self.languages).take(scores.argmax(axis=1)),
                scores.max(axis=1).clip(0, 1),
            ]
            return pa.StructArray.from_arrays(fields, ["language", "score"])

        return F.when(
            _has_letter(text), predict_language(sanitize_text(text))
        ).otherwise(undetermined)


def fit_language_model(
    docs_df: DataFrame,
    text: ColumnLike = "text",
    language: ColumnLike = "lang",
    *,
    examples_per_language: int = 5000,
    landmarks: int = 256,
    penalty: float = 0.01,
    kernel: NgramPresenceKernel = NgramPresenceKernel(),
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on the rows with a language label and at least one letter, ignoring duplicates and other columns.

    Training uses a bounded stratified sample, selected by text hash: about ``examples_per_language`` texts per
    language, or all of them if there are fewer. The ``landmarks`` are split about evenly across languages, so
    allow a few dozen per language.
    """
    labelled_df = docs_df.select(
        sanitize_text(text).alias("text"),
        column(language).cast("string").alias("language"),
    )
    labelled_df = labelled_df.filter(
        F.col("language").isNotNull() & _has_letter("text")
    )
    distinct_counts_df = labelled_df.groupBy("language").agg(
        F.count_distinct(F.xxhash64("text"))
    )
    text_counts = dict(collect_bounded(distinct_counts_df, MAX_LANGUAGES, "languages"))
    # A uniform value scaled by the language's text count approximates the text's random rank within that language.
    sample_rank = (
        deterministic_uniform(seed, "text")
        * constant(text_counts, "map<string, bigint>")[F.col("language")]
    )
    examples_df = materialize(
        labelled_df.withColumn("place", sample_rank)
        .filter(F.col("place") < examples_per_language)
        .distinct()
    )

    languages = sorted(examples_df.agg(F.collect_set("language")).first()[0])
    if not languages:
        return LanguageModel(kernel, [], np.zeros((1 << kernel.bits, 0), np.float32))
    packed_landmarks = _pack_landmark_vectors(examples_df, kernel, landmarks)
    num_landmarks = len(packed_landmarks)

    def build_design_matrix(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        targets = np.eye(len(languages))[
            pc.index_in(batch["language"], pa.array(languages)).to_numpy()
        ]
        yield np.hstack(
            [
                kernel.products(
                    batch["text"], _unpack_to_unit_columns(packed_landmarks)
                ),
                targets,
            ]
        )

    gram = compute_gram_matrix(
        ensure_parallelism(examples_df),
        build_design_matrix,
        num_landmarks + len(languages),
    )
    basis = _unpack_to_unit_columns(packed_landmarks)
    regularized_gram = gram[:num_landmarks, :num_landmarks] + penalty * (
        basis.T @ basis
    )
    coefficients = np.linalg.lstsq(
        regularized_gram, gram[:num_landmarks, num_landmarks:], rcond=1e-10
    )[0]
    return LanguageModel(
        kernel, languages, _quantize_weights(basis @ coefficients.astype(np.float32))
    )


def _pack_landmark_vectors(
    examples_df: DataFrame, kernel: NgramPresenceKernel, landmarks: int
) -> np.ndarray:
    """Collect the bit-packed presence vectors of the lowest-ranked examples; their texts stay on the executors."""

    @F.arrow_udf("binary")
    def pack_presence(texts: pa.Array) -> pa.Array:
        packed_chunks = (
            np.packbits(kernel.presence(chunk), axis=1)
            for chunk in iter_text_chunks(texts, max_rows=TEXTS_PER_MATMUL)
        )
        return pa.array(
            [row.tobytes() for packed_chunk in packed_chunks for row in packed_chunk],
            pa.binary(),
        )

    max_rank = (
        examples_df.select("place")
        .orderBy("place")
        .limit(landmarks)
        .collect()[-1]
        .place
    )
    landmarks_df = examples_df.filter(F.col("place") <= max_rank).select(
        pack_presence("text")
    )
    return np.stack(
        [
            np.frombuffer(bits, np.uint8)
            for bits in sorted(row[0] for row in landmarks_df.collect())
        ]
    )


def _unpack_to_unit_columns(packed: np.ndarray) -> np.ndarray:
    present = np.unpackbits(packed, axis=1)
    return (present / _compute_row_norms(present).astype(np.float32)[:, None]).T


def _compute_row_norms(present: np.ndarray) -> np.ndarray:
    return np.sqrt([np.count_nonzero(row) for row in present])


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights to a step size at which float32 sums are exact, so that scores do not depend on batching."""
    step = 2.0 ** (np.ceil(np.log2(np.abs(weights).sum(axis=0).max())) - 23)
    return (np.round(weights / step) * step).astype(np.float32)


def _has_letter(text: ColumnLike) -> Column:
    return column(text).rlike(r"\p{L}")
