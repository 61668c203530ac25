import random
import string

import numpy as np
import pyarrow as pa
import pytest

from shoppulse.llm import quality, toxicity
from shoppulse.llm.near_duplicates import SimilarityConfig
from shoppulse.llm.training import SampleLimits, build_labelled_sample
from shoppulse.sources.tables import create_literal_df
from tests.llm.support import (
    create_corpus,
    extra_columns_unchanged,
    make_edge_case_rows,
    plan_contains,
    generate_text,
    with_extra_columns,
    words,
)

# The insults and their misspellings are synthetic test data.
INSULTS = ["blockheaded", "nincompoop", "dunderwit"]
MISSPELLED_INSULTS = ["bl0ckheaded", "nincomp00p", "dunderwitt"]


def make_toxic_text(seed, insults=INSULTS):
    rng, tokens = random.Random(seed), words(60, seed)
    for index in rng.sample(range(60), 3):
        tokens[index] = rng.choice(insults)
    return " ".join(tokens)


def make_random_words(count, seed, alphabet=string.ascii_lowercase):
    """Generate synthetic words of random letters that share few long n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=10)) for _ in range(count)]


def make_text_with_junk_passage(seed):
    """Generate a text of four passages, with junk in the passage at index ``seed % 4``."""
    tokens = words(4 * 96, seed)
    return " ".join(
        f"{word}###" if index // 96 == seed % 4 else word
        for index, word in enumerate(tokens)
    )


def make_labels_df(spark, label_col, rows):
    return create_literal_df(spark, list(rows), f"doc_id bigint, {label_col} int")


@pytest.fixture(scope="module")
def toxicity_model(narrow_spark):
    docs_df = create_corpus(
        narrow_spark,
        (
            (n, generate_text(60, n) if n % 5 else make_toxic_text(n))
            for n in range(400)
        ),
    )
    labels_df = make_labels_df(
        narrow_spark, "toxic", ((n, int(n % 5 == 0)) for n in range(400))
    )
    return toxicity.fit_toxicity(
        with_extra_columns(docs_df, "toxic", "label", "draw", "key"), labels_df
    )


@pytest.fixture(scope="module")
def quality_model(narrow_spark):
    docs_df = create_corpus(
        narrow_spark,
        (
            (n, generate_text(4 * 96, n) if n % 3 else make_text_with_junk_passage(n))
            for n in range(150)
        ),
    )
    labels_df = make_labels_df(
        narrow_spark, "quality", ((n, int(n % 3 > 0)) for n in range(150))
    )
    return quality.fit_quality(
        with_extra_columns(docs_df, "quality", "label", "bag"), labels_df, steps=400
    )


@pytest.mark.parametrize("insults", [INSULTS, MISSPELLED_INSULTS])
def test_detects_held_out_insults_including_misspellings(toxicity_model, insults):
    toxic_scores = toxicity_model.probabilities(
        pa.array(make_toxic_text(n, insults) for n in range(500, 600))
    )
    clean_scores = toxicity_model.probabilities(
        pa.array(generate_text(60, n) for n in range(600, 700))
    )
    assert (toxic_scores >= 0.5).mean() >= 0.95 and (clean_scores < 0.5).all()


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_detects_insults_when_duplicates_dominate_training_data(narrow_spark, ending):
    # No insult contains these letters, so filler n-grams cannot help to detect one.
    filler = make_random_words(800, 0, "fgjqsvxyz")
    duplicated_texts = [" ".join(filler[:400]), " ".join([*filler[400:], INSULTS[0]])]
    rows = [
        (n, generate_text(60, n) if n % 5 else make_toxic_text(n), int(n % 5 == 0))
        for n in range(400)
    ]
    rows += [
        (n, duplicated_texts[n % 2] + ending.format(n), n % 2) for n in range(400, 1200)
    ]
    labels_df = make_labels_df(narrow_spark, "toxic", (row[::2] for row in rows))
    model = toxicity.fit_toxicity(
        create_corpus(narrow_spark, (row[:2] for row in rows)), labels_df
    )
    toxic_scores = model.probabilities(
        pa.array(make_toxic_text(n) for n in range(500, 600))
    )
    clean_scores = model.probabilities(
        pa.array(generate_text(60, n) for n in range(600, 700))
    )
    assert (toxic_scores >= 0.5).mean() >= 0.95 and (clean_scores < 0.5).all()


def test_recall_stays_high_with_many_distinct_insults(narrow_spark):
    insults = make_random_words(200, 2)
    training_insults = [*insults * 7, *insults[:100] * 5]
    texts = [make_toxic_text(n, [insult]) for n, insult in enumerate(training_insults)]
    texts += [generate_text(60, n) for n in range(len(training_insults), 4000)]
    labels_df = make_labels_df(
        narrow_spark,
        "toxic",
        ((n, int(n < len(training_insults))) for n in range(4000)),
    )
    model = toxicity.fit_toxicity(
        create_corpus(narrow_spark, enumerate(texts)), labels_df
    )
    held_out_texts = pa.array(
        make_toxic_text(n, [insult]) for n, insult in enumerate(insults, 5000)
    )
    clean_scores = model.probabilities(
        pa.array(generate_text(60, n) for n in range(6000, 6100))
    )
    assert (model.probabilities(held_out_texts) >= 0.5).mean() >= 0.95 and (
        clean_scores < 0.5
    ).all()


def test_text_embedding_is_mean_of_subword_vectors(toxicity_model):
    first, second, combined = toxicity_model.embed(
        pa.array(["nincompoop", "an", "Nincompoop! an an"])
    )
    ngram_counts = [
        sum(max(len(word) + 3 - n, 0) for n in range(3, 7)) + 1
        for word in ("nincompoop", "an")
    ]
    assert np.abs(first).max() > 0
    assert np.allclose(
        combined,
        np.average([first, second], 0, [ngram_counts[0], 2 * ngram_counts[1]]),
        rtol=1e-4,
    )


def test_attention_identifies_junk_passage_in_held_out_documents(
    narrow_spark, quality_model
):
    rows = [
        (n, make_text_with_junk_passage(n) if n < 540 else generate_text(4 * 96, n))
        for n in range(500, 580)
    ]
    scored_df = quality.score_quality(create_corpus(narrow_spark, rows), quality_model)
    for row in quality.explain_quality(scored_df, quality_model).collect():
        weights = [passage.weight for passage in row.passages]
        assert [passage.words for passage in row.passages] == [96] * 4
        assert sum(weights) == pytest.approx(1)
        assert (row.quality < 0.3) == (row.doc_id < 540)
        assert row.doc_id >= 540 or np.argmax(weights) == row.doc_id % 4


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = quality.QualityModel.untrained(96, np.zeros(quality.NUM_FEATURES), 4)
    for weights in model.weights.values():
        weights += rng.normal(0, 0.3, weights.shape)
    features = rng.random((6, quality.NUM_FEATURES))
    bag_sizes = np.array([1, 2, 3])
    labels = np.array([0, 1, 0])

    def compute_loss():
        scores = model.forward(features, bag_sizes).probabilities
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, bag_sizes, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_scores_all_edge_case_rows_without_shuffle(narrow_spark, request, name):
    score_fn = {"toxicity": toxicity.score_toxicity, "quality": quality.score_quality}[
        name
    ]
    model = request.getfixturevalue(f"{name}_model")
    scored_df = score_fn(
        with_extra_columns(
            create_corpus(narrow_spark, make_edge_case_rows()), name, "score"
        ),
        model,
    )
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and extra_columns_unchanged(
        rows, "score"
    )
    for row in rows:
        assert 0 <= row[name] <= 1
        assert row[name] == pytest.approx(
            model.probabilities(pa.array([row.text or ""]))[0]
        )
    assert not plan_contains(scored_df, "Exchange")
    assert score_fn(create_corpus(narrow_spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("fit", "label"),
    [(toxicity.fit_toxicity, "toxic"), (quality.fit_quality, "quality")],
)
def test_fit_handles_empty_corpus_and_single_class_edge_cases(narrow_spark, fit, label):
    texts = pa.array(["", "one"])
    labels_df = make_labels_df(
        narrow_spark,
        label,
        [(doc_id, 1) for doc_id, _ in make_edge_case_rows()] + [(-1, None)],
    )
    assert fit(create_corpus(narrow_spark, []), labels_df).probabilities(
        texts
    ).tolist() == [0.5, 0.5]
    assert (
        fit(
            create_corpus(narrow_spark, make_edge_case_rows()), labels_df, steps=50
        ).probabilities(texts)
        > 0.5
    ).all()


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(narrow_spark):
    docs_df = create_corpus(narrow_spark, ((n, "x" * 100) for n in range(200)))
    labels_df = make_labels_df(
        narrow_spark, "y", ((n, n % 2) for n in range(100, 3000))
    )

    def collect_sample(df, limits):
        return sorted(
            build_labelled_sample(
                df, labels_df, "y", limits, "doc_id", "text"
            ).collect()
        )

    row_limited_sample = collect_sample(docs_df, SampleLimits(rows=30))
    assert len(row_limited_sample) == 30
    assert (
        collect_sample(docs_df.repartition(5), SampleLimits(rows=30, text_bytes=1250))
        == row_limited_sample[:12]
    )


def test_sample_deduplicates_texts_per_label(narrow_spark):
    duplicated_text = generate_text(200, 999)
    texts = [*(generate_text(60, n) for n in range(28)), *[duplicated_text] * 200]
    texts += [f"{duplicated_text} copy{n}" for n in range(200)]
    docs_df = create_corpus(narrow_spark, enumerate(texts))
    labels_df = make_labels_df(
        narrow_spark, "y", ((n, n % 2) for n in range(len(texts)))
    )
    rows = build_labelled_sample(
        docs_df,
        labels_df,
        "y",
        SampleLimits(rows=31),
        "doc_id",
        "text",
        SimilarityConfig(),
    ).collect()
    assert sorted(
        row.label for row in rows if row.text.startswith(duplicated_text)
    ) == [0, 1]
    assert len(rows) == 30 and {row.text for row in rows} >= set(texts[:28])
