"""Queries that run each corpus operator, with its default settings, on its full input table (see ``tables``).

Each query takes a Spark session and the data directory and returns a report with one row per document, vector or
search hit. Reports contain digests instead of texts, so runs are cheap to compare. The ``sql`` directory has
independent DuckDB SQL implementations of several queries, used by the tests.
"""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import mixing
from tabloom.llm.alignment import align_tokenizers
from tabloom.llm.batches import unflatten_bytes, flatten_to_bytes, lengths_to_offsets
from tabloom.llm.bpe import BytePairTokenizer, load_tokenizer
from tabloom.llm.columns import crc32_fold, word_count
from tabloom.llm.embedding_dedup import find_embedding_components
from tabloom.llm.language import fit_language_model
from tabloom.llm.license_scan import scan_licenses
from tabloom.llm.license_templates import LICENSE_NAMES
from tabloom.llm.line_dedup import remove_shared_lines
from tabloom.llm.near_dedup import NearDuplicateConfig, find_near_duplicate_components
from tabloom.llm.quality import (
    DEFAULT_QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
)
from tabloom.llm.secret_features import get_frequent_words
from tabloom.llm.secret_scan import fit_secret_classifier, scan_for_secrets
from tabloom.llm.sharding import MAX_UNSPLIT_GROUP_FRACTION, assign_shards
from tabloom.llm.spelling import extract_words, group_spelling_variants
from tabloom.llm.tables import load_corpus_table, load_documents
from tabloom.llm.text_statistics import document_statistics
from tabloom.llm.tokenizer_pair import TokenizerPair, load_tokenizer_pair
from tabloom.llm.top_k import build_block_index, quantize, search_top_k
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import join_group_stats

RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
MIN_WORD_LENGTH = 5
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_REPEATS = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, using a model trained on an 80% split of the documents."""
    doc_stats, model = train_quality_model(spark, data_dir)
    scored = doc_stats.select(
        "doc_id", "held_out", model.score("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int")
    )


def inner_product_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k neighbours by integer inner product for every ``query_every``-th id, excluding itself."""
    vectors = load_corpus_table(spark, data_dir, "embeddings").withColumn(
        "weights", quantize("embedding", 256)
    )
    query_vectors = vectors.filter(F.col("vec_id") % query_every == 0)
    index = build_block_index(vectors, "vec_id", "weights")
    hits = search_top_k(index, query_vectors, "vec_id", "weights", k, skip_own_id=True)
    return hits.select("query_id", "rank", F.col("doc_id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained on a 75% split of the documents."""
    docs = load_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(folds=4, fold=2)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    predictions = docs.select(
        "doc_id", "held_out", model.identify("text").alias("guess")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("guess.language").alias("lang_pred"), "guess.score"
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 40,
    whole_group_share: float = MAX_UNSPLIT_GROUP_FRACTION,
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, clustered by source, language and length."""
    docs = load_corpus_table(spark, data_dir, "documents")
    sharded = assign_shards(
        docs, SHARD_DIMENSIONS, shards=shards, whole_group_share=whole_group_share
    )
    # ``grown_shard`` is null: shards are balanced by bytes, so no row has a guaranteed assignment if one is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "is_split",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to BPE token ids and decode them, reporting digests of the ids and the decoded bytes."""
    return tokenize(
        load_documents(spark, data_dir), load_default_tokenizer(tokenizer_dir)
    ).drop("token_ids")


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by Jaccard similarity of their word shingles, marking the lowest id per cluster as kept."""
    return find_near_duplicate_components(
        load_documents(spark, data_dir), NearDuplicateConfig(shingle_words, threshold)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights, and report how many words each document contributes."""
    doc_sizes, rates = plan_data_mix(load_documents(spark, data_dir))
    resampled = mixing.resample_documents(doc_sizes, rates, "key")
    sampled_totals = resampled.groupBy("row").agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    report = (
        join_group_stats(doc_sizes, rates, ["source"])
        .join(sampled_totals, "row", "left")
        .fillna(0, ["taken", "copies"])
    )
    return report.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster the embeddings within each label by cosine similarity, marking the lowest id per cluster as kept."""
    return find_embedding_components(
        load_corpus_table(spark, data_dir, "embeddings"), threshold, within="label"
    )


def leaked_secrets(spark: SparkSession, data_dir: str, reviewed_path: str) -> DataFrame:
    """Scan each document for credentials, using a classifier trained on a Parquet table of reviewed findings."""
    return scan_corpus_for_secrets(
        load_documents(spark, data_dir), spark.read.parquet(reviewed_path)
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that also appear in a document with a lower id, and report a digest of the remaining text."""
    cleaned = remove_shared_lines(
        load_documents(spark, data_dir).select("doc_id", "text")
    )
    text_digest = F.sha2(F.coalesce("document.text", F.lit("")), 256)
    return cleaned.select(
        "document.doc_id", "n_lines", "n_dropped", text_digest.alias("kept_sha256")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by their corpus-wide counts."""
    aligned = align_tokenizers(
        load_documents(spark, data_dir), load_default_tokenizer_pair(tokenizer_dir)
    ).documents()
    return aligned.withColumn("groups", _describe_groups("groups")).select(
        "doc_id",
        "n_a",
        "n_b",
        "groups.n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups.groups_sha256",
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Map each recurring word in the corpus to a much more frequent spelling at edit distance 1, if one exists."""
    return group_spelling_variants(
        extract_words(load_documents(spark, data_dir), min_length), min_length
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licences, reporting where common ones are named, all labels found and the top score."""
    license_names = [template.name for template in LICENSE_NAMES]
    scanned = scan_licenses(load_documents(spark, data_dir))

    def format_labels(labels: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.withColumn(
        "base",
        F.filter("findings", lambda finding: finding.template.isin(license_names)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("findings.label").alias("labels"),
        F.zeroifnull(F.array_max("findings.score")).alias("score"),
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, QualityModel]:
    """Return the statistics of all documents and a quality model fitted on those that are not held out."""
    statistics = document_statistics("text").alias("statistics")
    doc_stats = materialize(
        load_documents(spark, data_dir).select(
            "doc_id", _is_held_out(folds=5, fold=0), statistics
        )
    )
    labels = load_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    examples = doc_stats.filter(~F.col("held_out")).join(labels, "doc_id")
    return doc_stats, fit_quality_model(examples, "statistics", "quality")


def scan_corpus_for_secrets(docs: DataFrame, reviewed_findings: DataFrame) -> DataFrame:
    """Return each candidate secret with its classification. The feature dictionary is built from ``docs``."""
    return scan_for_secrets(
        docs, fit_secret_classifier(reviewed_findings, get_frequent_words(docs))
    )


def plan_data_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return document sizes and source sampling rates for a mix weighted 5, 2, 1, 5, ... at 150% of the corpus size."""
    sampling_columns = [
        word_count("text").alias("size"),
        mixing.get_sampling_key().alias("key"),
    ]
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            *sampling_columns,
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(doc_sizes, "size"), SOURCE_WEIGHTS
    )
    return doc_sizes, materialize(
        mixing.compute_repetition_rates(sources, MIX_SIZE_RATIO, MAX_REPEATS)
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the 50,000-token BPE tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return load_tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def load_default_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from the same directory as ``load_default_tokenizer``."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return load_tokenizer_pair(directory / BYTE_LEVEL_FILE, directory / PIECE_FILE)


def tokenize(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and token count, with SHA-256 digests of the ids (as little-endian
    unsigned 32-bit integers) and of the decoded bytes."""

    # Use a single UDF over the ids so Spark chains it in the encoder's Python worker instead of starting a second one.
    @F.arrow_udf(
        "struct<token_ids: array<int>, n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    )
    def round_trip(ids: pa.Array) -> pa.Array:
        token_counts = ids.value_lengths().cast(pa.int64())
        packed_ids = unflatten_bytes(
            ids.flatten().to_numpy().astype("<u4"),
            4 * lengths_to_offsets(token_counts.to_numpy()),
        )
        fields = [
            ids,
            token_counts,
            _sha256(packed_ids),
            _sha256(tokenizer.decode_batch(ids)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["token_ids", "n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return docs.select(
        "doc_id", round_trip(tokenizer.encode("text")).alias("tokens")
    ).select("doc_id", "tokens.*")


def _describe_groups(groups: str) -> Column:
    """Return the group count and a digest of the ids serialized as ``a1,a2|b1;a3|b2,b3`` (empty if no groups)."""

    @F.arrow_udf("struct<n_groups: bigint, groups_sha256: string>")
    def describe(doc_groups: pa.Array) -> pa.Array:
        group_counts, (a_ids, b_ids) = (
            doc_groups.value_lengths().cast(pa.int64()),
            doc_groups.flatten().flatten(),
        )
        lengths = np.stack(
            [a_ids.value_lengths(), b_ids.value_lengths()], axis=1
        ).ravel()
        offsets = lengths_to_offsets(lengths)
        is_b = np.repeat(np.tile([False, True], len(a_ids)), lengths)
        ids = np.zeros(offsets[-1], np.int32)
        delimiters = np.full(offsets[-1], ord(","), np.uint8)
        ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = (
            a_ids.flatten(),
            b_ids.flatten(),
        )
        delimiters[offsets[1::2] - 1], delimiters[offsets[2::2] - 1] = ord("|"), ord(
            ";"
        )

        id_strings = pc.binary_join_element_wise(
            pa.arange(0, int(ids.max(initial=0)) + 1).cast(pa.string()), "", " "
        )
        serialized, byte_offsets = flatten_to_bytes(id_strings.take(ids))
        serialized = serialized.copy()
        serialized[byte_offsets[1:] - 1] = delimiters
        doc_ranges = pairwise(
            byte_offsets[offsets[2 * lengths_to_offsets(group_counts.to_numpy())]]
        )
        digests = [
            (
                hashlib.sha256(serialized[start : end - 1]).hexdigest()
                if end > start
                else ""
            )
            for start, end in doc_ranges
        ]
        return pa.StructArray.from_arrays(
            [group_counts, pa.array(digests, pa.string())],
            ["n_groups", "groups_sha256"],
        )

    return describe(groups)


def _is_held_out(folds: int, fold: int) -> Column:
    return crc32_fold("doc_id", folds).eqNullSafe(fold).alias("held_out")


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value.as_buffer()).hexdigest() for value in values], pa.string()
    )
