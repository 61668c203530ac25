import shutil

import pytest

from shoppulse.llm import (
    katz,
    neighbours,
    quality,
    queries,
    secret_scan,
    sharding,
    toxicity,
)
from shoppulse.llm.models import load_model, save_model
from tests.support import assert_same_rows, to_sorted_rows

# Maps each model type to its (fit, transform) functions. Both take a table loader.
MODEL_CASES = {
    "toxicity": (
        lambda load_table: toxicity.fit_toxicity(
            load_table("documents"), load_table("labels"), steps=20
        ),
        lambda load_table, model: toxicity.score_toxicity(
            load_table("documents"), model
        ),
    ),
    "quality": (
        lambda load_table: quality.fit_quality(
            load_table("documents"), load_table("labels"), steps=20
        ),
        lambda load_table, model: quality.score_quality(load_table("documents"), model),
    ),
    "secrets": (
        lambda load_table: queries.train_secret_model(load_table("documents")),
        lambda load_table, model: load_table("benchmark").select(
            model.log_likelihood_ratio("text")
        ),
    ),
    "katz": (
        lambda load_table: katz.fit_katz(load_table("documents")),
        lambda load_table, model: katz.score_katz(
            load_table("benchmark"), {"m": model}
        ).select("m.*"),
    ),
    "shards": (
        lambda load_table: sharding.fit_shard_tree(
            load_table("documents"), ["lang"], "n_chars", shards=3
        ),
        lambda load_table, tree: sharding.assign_shards(load_table("documents"), tree),
    ),
    "graphs": (
        lambda load_table: neighbours.build_index(load_table("embeddings")),
        lambda load_table, index: neighbours.nearest_neighbours(
            index, load_table("embeddings")
        ),
    ),
}


@pytest.mark.parametrize("kind", MODEL_CASES)
def test_model_loaded_from_copied_directory_gives_same_results(
    narrow_spark, sample, tmp_path, kind
):
    def load_table(name):
        return queries.load(narrow_spark, sample, name)

    fit, transform = MODEL_CASES[kind]
    model = fit(load_table)
    save_model(narrow_spark, model, f"{tmp_path}/saved")
    loaded = load_model(
        narrow_spark, str(shutil.copytree(tmp_path / "saved", tmp_path / "copy"))
    )
    expected = to_sorted_rows(transform(load_table, model))
    assert type(loaded) is type(model) and len({row[-1] for row in expected}) > 1
    assert_same_rows(to_sorted_rows(transform(load_table, loaded)), expected)


def test_save_rejects_existing_directory_and_load_rejects_incomplete_model(
    narrow_spark, tmp_path
):
    with pytest.raises(FileExistsError):
        save_model(narrow_spark, secret_scan.SecretModel([0.0]), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no complete model"):
        load_model(narrow_spark, str(tmp_path))
