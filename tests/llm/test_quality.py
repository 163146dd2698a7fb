import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm.gram import compute_gram_matrix
from tabloom.llm.quality import (
    sample_fourier_features,
    fit_quality_model,
    keep_good_documents,
)
from tabloom.llm.queries import quality_scores
from tabloom.llm.text_statistics import (
    STATISTICS,
    document_statistics,
    compute_text_statistics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import (
    assert_same_rows,
    read_pandas_table,
    get_physical_plan,
    roc_auc,
)


def junk(seed: int) -> str:
    """Generate synthetic low-quality text by corrupting prose."""
    return [
        prose(seed).upper().replace(" ", "!! "),
        prose(seed).replace(" ", "### "),
        prose(seed, 2) * 40,
    ][seed % 3]


def fit(table, examples):
    return fit_quality_model(
        table("text string, good int", examples), document_statistics("text"), "good"
    )


@pytest.fixture(scope="module")
def model(table):
    return fit(
        table,
        [(prose(n, 10 + 3 * n), 1) for n in range(150)]
        + [(junk(n), 0) for n in range(60)],
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = sample_fourier_features(scales, 20_000, seed=1)(points)
    exact_kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - exact_kernel).max() < 0.03


def test_gram_matrix_sums_over_partitions(spark):
    gram = compute_gram_matrix(
        spark.range(0, 100, 1, 7),
        lambda batch: [np.vander(batch["id"].to_numpy(), 3)],
        3,
    )
    assert np.array_equal(gram, np.vander(range(100), 3).T @ np.vander(range(100), 3))


def test_weights_and_calibration_match_reference_ridge_and_isotonic_regression(table):
    rng = np.random.default_rng(0)
    statistics = rng.normal(size=(60, len(STATISTICS)))
    labels = (statistics[:, 0] + rng.normal(size=60) > 0).astype(int)
    train_df = table(
        "statistics array<double>, good int", zip(statistics.tolist(), labels)
    )
    fitted = fit_quality_model(train_df, "statistics", "good", feature_count=32)
    features = fitted.features(statistics)
    centred = labels - labels.mean()

    def fit_ridge(mask: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(
            np.vstack([features[mask], 0.1**0.5 * np.eye(32)]),
            np.pad(centred[mask], (0, 32)),
        )[0]

    assert np.allclose(fitted.weights, fit_ridge(np.ones(60, bool)))
    loo_scores = np.round(
        [
            labels.mean() + features[n] @ fit_ridge(np.arange(60) != n)
            for n in range(60)
        ],
        3,
    )
    for score in loo_scores:
        lows, highs = loo_scores[loo_scores <= score], loo_scores[loo_scores >= score]
        expected = max(
            min(
                labels[(loo_scores >= low) & (loo_scores <= high)].mean()
                for high in highs
            )
            for low in lows
        )
        assert np.interp(
            score, fitted.ridge_scores, fitted.probabilities
        ) == pytest.approx(expected)


def test_text_statistics_match_known_values():
    stats = dict(
        zip(STATISTICS, compute_text_statistics(pa.array(["Go go né 42#\ngo"]))[0])
    )
    assert np.expm1([stats["characters"], stats["words_per_line"]]) == pytest.approx(
        [15, 2.5]
    )
    ratios = [
        stats[name] ** 2
        for name in ("digit", "capital", "symbol_words", "doubled_words", "top_word")
    ]
    assert ratios == pytest.approx([2 / 15, 1 / 15, 1 / 5, 1 / 5, 2 / 5])


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(1), "a", "a", prose(2)]
    unbatched_stats = np.vstack(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    assert np.array_equal(compute_text_statistics(pa.array(texts)), unbatched_stats)


def test_scores_held_out_documents_accurately(spark, corpus_dir):
    scores = quality_scores(spark, corpus_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(
        read_pandas_table(corpus_dir, "documents").doc_id
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        read_pandas_table(corpus_dir, "labels").dropna()
    )
    assert roc_auc(held_out.quality, held_out.score) > 0.95
    assert (held_out.quality == held_out.predicted).mean() > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir, tmp_path):
    labels = read_pandas_table(corpus_dir, "labels").dropna()
    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id],
        "quality",
    ] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)),
        quality_scores(spark, corpus_dir),
        tolerance=1e-5,
    )


def test_filter_drops_low_quality_documents_without_shuffle(table, model):
    good_texts = [prose(n) for n in range(500, 520)]
    filtered_df = keep_good_documents(
        table(
            "text string",
            [(text,) for text in good_texts + [*map(junk, range(500, 520))]],
        ),
        model,
    )
    assert_same_rows(filtered_df, [(text,) for text in good_texts])
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert (np.diff(model.probabilities) >= 0).all()


def test_scores_edge_case_rows_and_preserves_columns(awkward, no_documents, model):
    scores = awkward.select("text", model.score(document_statistics("text"))).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({(text or "", score) for text, score in scores}) == len(
        {text or "" for text, _ in scores}
    )
    filtered_df = keep_good_documents(awkward, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        awkward.columns,
        sum(score >= 0.3 for _, score in scores),
    )
    assert keep_good_documents(no_documents, model).collect() == []


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([None, 7], 0.5), ([1, 1, None], 1.0), ([0], 0.0), ([0, 1], 0.5)],
)
def test_uninformative_labels_give_constant_score(table, labels, score):
    model = fit(table, [("the same text", label) for label in labels])
    texts_df = table("text string", [(None,), (prose(1),)])
    assert_same_rows(
        texts_df.select(model.score(document_statistics("text"))), [(score,)] * 2
    )
