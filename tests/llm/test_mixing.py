from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tabloom.llm import mixing
from tabloom.llm.columns import word_count
from tabloom.llm.queries import plan_data_mix, source_mix
from tests.llm.corpus import split_words
from tests.support import (
    assert_same_rows,
    read_pandas_table,
    get_physical_plan,
    to_rows,
)


def reference_source_targets(sizes: dict, weights: dict, budget: float) -> dict:
    allocated = {}
    while remaining := [
        source for source in sizes if source not in allocated and weights[source]
    ]:
        per_weight = (budget - sum(allocated.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 2 * sizes[source]
            for source in remaining
            if per_weight * weights[source] > 2 * sizes[source]
        }
        allocated |= capped or {
            source: per_weight * weights[source] for source in remaining
        }
    return {source: allocated.get(source, 0) for source in sizes}


@pytest.mark.parametrize("share", [0.3, 1.5, 2.5])
def test_excess_budget_is_redistributed_until_no_target_exceeds_cap(
    table, as_if_large, share
):
    sizes = {f"s{n}": n * n % 97 for n in range(60)}
    weights = dict(zip(sizes, cycle([5, 2, 1, 0])))
    sources = table(
        "source string, source_size bigint, weight double",
        [(s, sizes[s], weights[s]) for s in sizes],
    )
    targets = dict(
        mixing.compute_repetition_rates(sources, share, 2)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        reference_source_targets(sizes, weights, share * sum(sizes.values()))
    )


def test_corpus_mix_matches_reference_targets(spark, corpus_dir):
    documents = read_pandas_table(corpus_dir, "documents").fillna(
        {"source": "\U0010ffff"}
    )
    mix = (
        source_mix(spark, corpus_dir).toPandas().merge(documents, validate="one_to_one")
    )
    assert len(mix) == len(documents) and list(mix["size"]) == [
        len(split_words(text)) for text in mix.text
    ]
    sizes = mix.groupby("source")["size"].sum().to_dict()
    targets = reference_source_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5 * sum(sizes.values())
    )
    assert list(mix.source_size) == list(mix.source.map(sizes))
    assert list(mix.target) == pytest.approx(list(mix.source.map(targets)))
    assert (mix.taken == mix.copies * mix["size"]).all() and (
        abs(mix.copies - mix.target / mix.source_size) < 1
    ).all()
    for source, rows in mix.groupby("source"):
        fraction = targets[source] / sizes[source] % 1
        stddev = (fraction * (1 - fraction) * (rows["size"] ** 2).sum()) ** 0.5
        assert abs(rows.taken.sum() - targets[source]) <= 3.5 * stddev + 1e-6


def test_sampling_rate_is_independent_of_document_length_in_small_sources(spark):
    text_expr = "repeat('word ', if(id % 5 = 0, 100, 5)) as text"
    docs = spark.range(6000).selectExpr(
        "id as doc_id", text_expr, "string(id div 5) as source"
    )
    sized_df, rates = plan_data_mix(docs)
    sampled_df = mixing.resample_documents(sized_df, rates, "key").join(
        rates.where("rate < 1"), "source"
    )
    (rate,) = {row.rate for row in rates.where("rate < 1").collect()}
    observed_rates = {
        size: count / (400 if size == 100 else 1600)
        for size, count in sampled_df.groupBy("size").count().collect()
    }
    assert observed_rates == pytest.approx({100: rate, 5: rate}, abs=0.06)


def test_extra_copies_match_fractional_rate_regardless_of_partitioning(
    spark, table, as_if_large
):
    docs = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 'hot', null) as source")
    rates = table("source string, rate double", [("hot", 2.25), (None, 0.1)])
    mixed_df = mixing.resample_documents(docs, rates, "id")
    copy_counts = Counter(to_rows(mixed_df))
    histogram = Counter((source, count) for (_, source), count in copy_counts.items())
    assert histogram == pytest.approx(
        {("hot", 2): 7500, ("hot", 3): 2500, (None, 1): 1000}, abs=150
    )
    assert copy_counts == Counter(
        to_rows(mixing.resample_documents(docs.repartition(3), rates, "id"))
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_upsampling_edge_case_rows_preserves_all_columns(awkward):
    rates = mixing.compute_source_sizes(awkward, word_count("text")).withColumn(
        "rate", F.lit(2.0)
    )
    mixed_df = mixing.resample_documents(awkward, rates, mixing.get_sampling_key())
    assert mixed_df.columns == awkward.columns
    assert_same_rows(mixed_df, awkward.union(awkward))


def test_null_texts_and_empty_input_return_no_rows(awkward, no_documents):
    for docs in (awkward.where("text is null"), no_documents):
        _, rates = plan_data_mix(docs)
        assert mixing.resample_documents(docs, rates, "doc_id").collect() == []
