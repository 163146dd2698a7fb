"""Fuzzy detection of licence names and notices using diagonal voting.

Each document's word k-grams are hashed and joined to their offsets in the templates. Every match votes for a
*diagonal*: the word position at which the template would start. Insertions and deletions shift later votes to
nearby diagonals, so neighbouring diagonals are merged, and spans with enough votes are verified by edit distance.

One edit affects at most k k-grams, which gives a lower bound on the votes for a true match (Jokinen and Ukkonen,
1991). There are therefore no false negatives, and few spans need verification. The texts are read twice, for
voting and for verification, and are shuffled only if there are too many spans to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabloom.functions.columns import constant
from tabloom.llm.batches import (
    GOLDEN_RATIO,
    iter_text_chunks,
    flatten_to_bytes,
    splitmix64,
    lengths_to_offsets,
    split_words,
)
from tabloom.llm.columns import sanitize_text
from tabloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import create_local_df
from tabloom.plans.skew import lookup_join

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters. This table maps all other bytes
# to spaces and lowercases A-Z.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
NGRAM_SIZE = 3
FINDING_TYPES = {
    "template": "string",
    "label": "string",
    "first_word": "int64",
    "words": "int64",
    "score": "double",
}
SCAN_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(pa.struct(FINDING_TYPES))}
)


class _CompiledTemplate(NamedTuple):
    """A tokenized template with its maximum edit distance ``edits`` and the n-gram size ``k`` used for voting."""

    template: LicenseTemplate
    words: list[bytes]
    edits: int
    k: int

    @property
    def sure_votes(self) -> int:
        return len(self.words) - self.k + 1 - self.k * self.edits


class _Finding(NamedTuple):
    template: str
    label: str
    first_word: int
    words: int
    score: float

    def overlaps(self, other: _Finding) -> bool:
        """Return whether the two findings overlap by more than half of the shorter one."""
        end = min(self.first_word + self.words, other.first_word + other.words)
        return 2 * (end - max(self.first_word, other.first_word)) > min(
            self.words, other.words
        )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``findings`` in the full ``text``, in text order, for each input row.

    A finding has a ``template``, a ``label``, a zero-based ``first_word``, a length in ``words``, and a ``score``
    of 1 minus the edits per template word. ASCII case and punctuation are ignored. Exact-match templates are
    reported at every occurrence. Of overlapping fuzzy matches, only the highest-scoring one is reported, with
    ties resolved in favour of the earlier template.

    Null and empty texts have no words and no findings. Duplicate rows and rows with null ids are scanned
    normally, other columns are ignored, and empty input produces empty output.
    """
    compiled_templates = [
        _compile_template(template, ngram_size) for template in templates
    ]
    text = sanitize_text("text")
    # Rows with the same join key share candidate spans. This is safe because each row verifies them on its own text.
    keyed_df = docs_df.select(
        "doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key")
    )
    spans_df = materialize(
        _merge_diagonals(
            _count_diagonal_votes(keyed_df, compiled_templates), compiled_templates
        )
    )
    scanned_df = lookup_join(keyed_df, spans_df, "key").select(
        "doc_id",
        _verify_candidate_spans("text", "spans", compiled_templates).alias("scan"),
    )
    return scanned_df.select("doc_id", "scan.*")


def _compile_template(template: LicenseTemplate, ngram_size: int) -> _CompiledTemplate:
    words = _tokenize(template.text.encode())
    if not words or not 0 < template.similarity <= 1:
        raise ValueError(
            f"The template {template.name!r} needs words and a similarity above 0, up to 1"
        )
    max_edits = math.floor(round((1 - template.similarity) * len(words), 9))
    return _CompiledTemplate(
        template, words, max_edits, min(ngram_size, len(words) // (max_edits + 1))
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(BYTE_NORMALIZATION_TABLE).split()


def _grams(texts: pa.Array, ngram_sizes: Sequence[int]) -> pa.Array:
    """Hash the n-gram of each size starting at each word of each text; n-grams extending past the end hash to 0."""
    data, offsets = flatten_to_bytes(texts)
    words = split_words(
        np.frombuffer(data.tobytes().translate(BYTE_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )
    num_words = len(words.rows)
    row_offsets = lengths_to_offsets(np.bincount(words.rows, minlength=len(texts)))
    word_hashes = np.pad(words.hashes, (0, max(ngram_sizes)))
    words_remaining = row_offsets[words.rows + 1] - np.arange(num_words)
    rolling_hashes = np.zeros(num_words, np.uint64)
    ngram_hashes = []
    for k in range(1, max(ngram_sizes) + 1):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO + word_hashes[k - 1 : k - 1 + num_words]
        )
        if k in ngram_sizes:
            ngram_hashes.append(splitmix64(rolling_hashes) * (words_remaining >= k))
    return pa.ListArray.from_arrays(
        row_offsets * len(ngram_sizes),
        np.stack(ngram_hashes, axis=1).ravel().view(np.int64),
    )


def _count_diagonal_votes(
    keyed_df: DataFrame, compiled_templates: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Count the n-gram matches (``votes``) per document, template and diagonal."""
    ngram_sizes = sorted({compiled.k for compiled in compiled_templates})
    template_hashes = _grams(
        pa.array([compiled.template.text for compiled in compiled_templates]),
        ngram_sizes,
    ).to_pylist()
    template_ngrams = [
        (
            hashes[offset * len(ngram_sizes) + ngram_sizes.index(compiled.k)],
            template_index,
            offset,
        )
        for template_index, (compiled, hashes) in enumerate(
            zip(compiled_templates, template_hashes)
        )
        for offset in range(len(compiled.words) - compiled.k + 1)
    ]

    @F.arrow_udf("array<bigint>")
    def hash_ngrams(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_grams(chunk, ngram_sizes) for chunk in iter_text_chunks(texts)]
        )

    doc_ngrams_df = keyed_df.select(
        "key", F.posexplode(hash_ngrams("text")).alias("entry", "gram")
    )
    doc_ngrams_df = doc_ngrams_df.withColumn(
        "place", F.expr(f"int(entry div {len(ngram_sizes)})")
    )
    template_ngrams_df = create_local_df(
        keyed_df.sparkSession, template_ngrams, "gram bigint, template int, offset int"
    )
    matches_df = lookup_join(doc_ngrams_df, template_ngrams_df, "gram", "inner")
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    return matches_df.groupBy("key", "template", diagonal).agg(
        F.count("*").alias("votes")
    )


def _merge_diagonals(
    votes_df: DataFrame, compiled_templates: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Return candidate ``spans`` per document, merging diagonals that are within the template's edit limit."""

    def lookup_by_template(values: list[int]) -> Column:
        return constant(values, "array<int>")[F.col("template")]

    max_edits = lookup_by_template([compiled.edits for compiled in compiled_templates])
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_edits
    )
    start = F.greatest(F.min("diagonal") - max_edits, F.lit(0))
    end = (
        F.max("diagonal")
        + lookup_by_template([len(compiled.words) for compiled in compiled_templates])
        + max_edits
    )
    span = F.struct("template", start.alias("start"), (end - start).alias("length"))
    return (
        votes_df.repartition("key")
        .withColumn("is_apart", is_new_band)
        .withColumn("band", F.count_if("is_apart").over(diagonal_window))
        .groupBy("key", "template", "band")
        .agg(F.sum("votes").alias("votes"), span.alias("span"))
        .where(
            F.col("votes")
            >= lookup_by_template(
                [compiled.sure_votes for compiled in compiled_templates]
            )
        )
        .groupBy("key")
        .agg(F.collect_list("span").alias("spans"))
    )


def _verify_candidate_spans(
    text: str, spans: str, compiled_templates: Sequence[_CompiledTemplate]
) -> Column:
    def collect_findings(words: list[bytes], spans: list[dict]) -> list[_Finding]:
        exact_matches = []
        fuzzy_matches = []
        best_matches = []
        for span in sorted(spans, key=lambda span: (span["template"], span["start"])):
            compiled = compiled_templates[span["template"]]
            start = span["start"]
            (fuzzy_matches if compiled.edits else exact_matches).extend(
                _find_fuzzy_matches(
                    compiled, words[start : start + span["length"]], start
                )
            )
        for finding in sorted(fuzzy_matches, key=lambda finding: -finding.score):
            if not any(map(finding.overlaps, best_matches)):
                best_matches.append(finding)
        return sorted(
            exact_matches + best_matches,
            key=lambda finding: (finding.first_word, finding.template),
        )

    @F.arrow_udf(from_arrow_type(SCAN_TYPE))
    def verify_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        documents = zip(
            map(_tokenize, texts.cast(pa.large_binary()).to_pylist()), spans.to_pylist()
        )
        return pa.array(
            [
                (len(words), collect_findings(words, doc_spans or []))
                for words, doc_spans in documents
            ],
            SCAN_TYPE,
        )

    return verify_spans(text, spans)


def _find_fuzzy_matches(
    compiled: _CompiledTemplate, span_words: list[bytes], span_start: int
) -> Iterator[_Finding]:
    """Yield the best match within the edit limit at each end position, preferring fewest edits, then longest.

    Computes the edit distance table with a free start position (Sellers, 1980), one template word at a time. Each
    cell is encoded as ``edits * edit_cost + match_start``, so a single minimum applies both criteria.
    """
    vocabulary = {word: word_id for word_id, word in enumerate(compiled.words)}
    word_ids = np.array([vocabulary.get(word, -1) for word in span_words])
    edit_cost = len(word_ids) + 1
    costs = np.arange(edit_cost)
    insertion_costs = costs * edit_cost
    for word in compiled.words:
        substitution_costs = costs[:-1] + edit_cost * (word_ids != vocabulary[word])
        costs = costs + edit_cost
        costs[1:] = np.minimum(costs[1:], substitution_costs)
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    for match_end in np.flatnonzero(costs // edit_cost <= compiled.edits).tolist():
        edits, match_start = divmod(int(costs[match_end]), edit_cost)
        template = compiled.template
        score = 1 - edits / len(compiled.words)
        yield _Finding(
            template.name,
            template.label,
            span_start + match_start,
            match_end - match_start,
            score,
        )
