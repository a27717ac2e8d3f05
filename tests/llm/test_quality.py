import numpy as np
import pytest
from pyspark.sql.functions import col

from clinimart.llm import quality_rules
from clinimart.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    remove_low_quality,
)
from clinimart.llm.quality_rules import BASE_COUNTS, LineRules
from clinimart.llm.rule_ensemble import (
    RuleEnsemble,
    RuleFitConfig,
    holds,
    lasso_logistic,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)


def generate_sentence(seed: int, n_words: int = 20) -> str:
    return " ".join(generate_words(seed, n_words))


def test_base_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, 60, 2 + seed)) for seed in range(5)),
    ] * 2
    result = quality_rules.evaluate_quality_rules(
        documents(spark, texts, source=[None] * len(texts))
    )
    actual = collect_by_doc_id(result, *BASE_COUNTS, "base_failed")
    for doc_id, text in enumerate(texts):
        counts = brute_force.compute_quality_counts(text)
        assert actual[doc_id] == (
            *counts,
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0],
        )


def test_removes_lines_only_when_repeated_within_a_host(spark):
    banner = generate_sentence(1000, 70)
    pages = [
        *[
            ("news", f"Page {n} of 9: SHARE this!\n{generate_sentence(n)}\n***")
            for n in range(3)
        ],
        ("news", f"{generate_sentence(3)}\npage  of, share this"),
        ("blog", f"Page 1 of 9: SHARE this!\n{generate_sentence(4)}"),
        *[("copies", generate_sentence(5))] * 5,
        (None, f"{banner}\n{generate_sentence(6, 30)}"),
        (None, f"{banner}\n{generate_sentence(7, 23)}"),
        (None, f"{generate_sentence(8, 24)}\n{banner}"),
        ("news", f"Page 2 of 2: share this\n{generate_sentence(9, 9)}"),
    ]
    hosts, texts = zip(*pages)
    df = documents(spark, texts, source=hosts, removed_lines=hosts)
    cleaned_df = quality_rules.remove_boilerplate(df, LineRules(max_documents=2))
    assert cleaned_df.columns == df.columns
    assert {
        doc_id: text
        for doc_id, (text,) in collect_by_doc_id(cleaned_df, "text").items()
    } == {
        **{n: f"{generate_sentence(n)}\n***" for n in range(3)},
        3: generate_sentence(3),
        **{n: texts[n] for n in range(4, 10)},
        10: generate_sentence(6, 30),
        12: generate_sentence(8, 24),
    }


def test_line_removal_also_requires_exceeding_max_share_of_host(spark):
    texts = [
        f"{generate_sentence(n)}\n{'rare' if n < 5 else 'usual'}" for n in range(20)
    ]
    df = documents(spark, texts, site=["a"] * 20)
    result = quality_rules.evaluate_quality_rules(
        df, LineRules(max_documents=2, max_share=0.25), host="site"
    )
    assert collect_by_doc_id(result, "removed_lines") == {
        n: ([] if n < 5 else [1],) for n in range(20)
    }


def test_removes_footers_from_large_host_despite_low_share(spark):
    # Synthetic pages. Each footer appears in under 0.5% of the host's 25,000 pages.
    removed_footers = ["Subscribe to our weekly letter today"] * 10 + [
        "Privacy policy"
    ] * 101
    retained_footers = ["A passage that a few near copies share"] * 9 + [
        "Summary"
    ] * 100
    footers = removed_footers + retained_footers
    footers += [""] * (25_000 - len(footers))
    texts = [
        f"{generate_sentence(n, 12)}\n{footer}" for n, footer in enumerate(footers)
    ]
    result = quality_rules.evaluate_quality_rules(
        documents(spark, texts, source=["hot"] * len(texts))
    )
    actual = collect_by_doc_id(result.filter("n_removed_words > 0"), "removed_lines")
    assert actual == {n: ([1],) for n in range(len(removed_footers))}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = rng.random((800, 12)) < 0.4
    labels = (rng.random(800) < 0.1 + 0.5 * design[:, 0] + 0.3 * design[:, 1]).astype(
        float
    )
    weights = lasso_logistic(design, labels, penalty=15.0)
    residuals = 1 / (1 + np.exp(-weights[0] - design @ weights[1:])) - labels
    gradient = design.T @ residuals
    active = weights[1:] != 0
    assert np.flatnonzero(active).tolist() == [0, 1] and abs(residuals.sum()) < 0.05
    assert gradient[active] == pytest.approx(
        -15 * np.sign(weights[1:][active]), abs=0.05
    )
    assert np.abs(gradient[~active]).max() <= 15


def test_rulefit_learns_interaction_from_noisy_labels_and_compiles_to_spark(spark):
    rng = np.random.default_rng(1)
    train, test = ({name: rng.random(1500) for name in "abcd"} for _ in range(2))

    def compute_true_labels(features: dict) -> np.ndarray:
        return ((features["a"] > 0.5) & (features["b"] < 0.6)) | (features["c"] > 0.9)

    labels = (compute_true_labels(train) ^ (rng.random(1500) < 0.05)).astype(float)
    model = RuleFitConfig(penalty=4).fit(train, labels)
    logits = model.intercept + sum(
        w * holds(rule, test) for rule, w in model.weights.items()
    )
    assert np.mean((logits > 0) == compute_true_labels(test)) > 0.98
    assert len(model.weights) < 60 and " and " in str(model)
    assert RuleEnsemble.from_json(model.to_json()) == model
    df = spark.createDataFrame(
        np.column_stack(list(test.values()))[:50].tolist(), list(test)
    )
    spark_probabilities = df.select(
        model.probability({name: col(name) for name in test})
    ).collect()
    assert [row[0] for row in spark_probabilities] == pytest.approx(
        1 / (1 + np.exp(-logits[:50]))
    )


def test_classifier_rejects_each_corruption_type_seen_in_training(spark):
    # Corrupt texts in three ways to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: "buy " * len(text),
    ]
    texts = [generate_sentence(n, 15 + n % 50) for n in range(400)]
    texts = [
        corruptions[n % 8](text) if n % 8 < 3 else text for n, text in enumerate(texts)
    ]
    df = documents(spark, texts, score=["x"] * 400)
    labels = [(n, int(n % 8 >= 3)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (9999, 0),
    ]
    labels = spark.createDataFrame(labels * 2, "doc_id long, quality int")
    model = fit_quality_model(df, labels, sample_rows=200)
    assert fit_quality_model(df.repartition(3), labels, sample_rows=200) == model
    filtered_df = remove_low_quality(df, model)
    assert filtered_df.columns == df.columns
    assert set(collect_by_doc_id(filtered_df)) == {n for n in range(400) if n % 8 >= 3}


@pytest.mark.parametrize("labels, predicted", [([(0, 1)], 1), ([(0, 0)], 0), ([], 0)])
def test_classifier_falls_back_to_prior_with_fewer_than_two_classes(
    spark, labels, predicted
):
    df = documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(
        df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    [(score, actual_prediction)] = set(
        collect_by_doc_id(score_quality(df, model), "score", "predicted").values()
    )
    assert 0 < score < 1 and actual_prediction == predicted
