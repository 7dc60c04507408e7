"""Tests for estimates and models against exact solutions or held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from nightreel import Study
from nightreel.models import assumptions, bootstrap, critic_bias
from nightreel.models.cross_fit import cross_fit
from nightreel.models.hand_labels import predict_subgenres
from nightreel.queries import finance, models, reception
from tests.support import (
    read_csv_export,
    make_film,
    imdb_rating,
    make_imdb_title,
    make_listing,
    make_review,
    collect_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def financial(spark, sample):
    return Study(spark, sample).films_financial.toPandas()


@pytest.fixture(scope="module")
def reviews(spark, sample):
    return Study(spark, sample).rt_reviews.toPandas()


def test_approx_quantiles_are_within_rank_tolerance(spark, sample, financial):
    groups = financial.groupby(["decade", "budget_tier"])["roi"]
    estimates = collect_rows(finance.approx_roi_quantiles(spark, sample))
    assert len(estimates) == len(groups)
    for decade, tier, film_count, *quantiles in estimates:
        values = groups.get_group((decade, tier))
        assert film_count == len(values)
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert (values < estimate).mean() <= probability + 0.001
            assert (values <= estimate).mean() >= probability - 0.001


def test_approx_critic_reach_is_close_to_exact_distinct_counts(spark, sample, reviews):
    years = reviews["creation_date"].dt.strftime("%Y").fillna("unknown")
    groups = {"all": reviews, **dict(list(reviews.groupby(years)))}
    estimates = collect_rows(reception.approx_critic_reach(spark, sample))
    assert {row[0] for row in estimates} == set(groups)
    for year, review_count, *approx_counts in estimates:
        exact_counts = (
            groups[year][["critic_name", "publication_name", "rt_id"]]
            .nunique()
            .tolist()
        )
        assert review_count == len(groups[year])
        assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_bootstrap_intervals_match_numpy_resampling(spark, sample, financial):
    roi_by_tier = financial[financial["roi"] <= 10_000].groupby("budget_tier")["roi"]
    rng = np.random.default_rng(5)
    intervals = collect_rows(models.roi_bootstrap_intervals(spark, sample))
    assert sorted(row[0] for row in intervals) == ["low", "micro", "mid", "wide"]
    for tier, film_count, mean, lower, upper in intervals:
        values = roi_by_tier.get_group(tier)
        resampled_means = rng.choice(values, (20_000, len(values))).mean(axis=1)
        assert (film_count, mean) == (len(values), pytest.approx(values.mean()))
        assert 0.01 < (resampled_means < lower).mean() < 0.045
        assert 0.955 < (resampled_means < upper).mean() < 0.99


def test_bootstrap_handles_large_and_small_groups(spark):
    size = 300_000
    df = spark.range(size + 29).selectExpr(
        "id", f"id < {size} AS is_large", "double(id % 2) AS v"
    )
    small, large = sorted(
        collect_rows(bootstrap.bootstrap_mean_intervals(df, "is_large", "v", "id"))
    )
    assert (small[1], *small[3:]) == (29, None, None)
    assert large[4] - large[3] == pytest.approx(
        2 * 1.96 * 0.5 / math.sqrt(size), rel=0.08
    )


def test_tier_effects_match_exact_ridge_solution(spark, sample, financial):
    genre_names = {
        genre.code: genre.name for genre in Study(spark, sample).genres.co_genres
    }

    def encode_features(row) -> dict:
        codes = {code.strip() for code in (row.genre_ids or "").split("|")}
        genres = [f"genre:{genre_names[code]}" for code in codes if code in genre_names]
        return dict.fromkeys(["intercept", f"tier:{row.budget_tier}", *genres], 1.0)

    design = (
        pd.DataFrame(map(encode_features, financial.itertuples()))
        .fillna(0)
        .drop(columns="tier:micro")
    )
    penalties = 0.1 * np.diag(design.columns != "intercept")
    response = np.r_[
        np.log(financial["revenue"] / financial["budget"]), np.zeros(len(penalties))
    ]
    solution = np.linalg.lstsq(np.vstack([design, penalties]), response)[0]

    actual = {
        term: values
        for term, *values in collect_rows(models.tier_effect_regression(spark, sample))
    }
    assert actual == {
        term: [design[term].sum(), pytest.approx(math.exp(coefficient), rel=1e-8)]
        for term, coefficient in zip(design, solution)
    }


def assert_effects_are_optimal(effects_df, reviews: pd.DataFrame) -> None:
    scored_pdf = reviews.dropna(subset=["critic_name", "normalized_score"])
    design = pd.get_dummies(
        scored_pdf[["critic_name", "rt_id"]], prefix=["critic", "movie"], dtype=float
    )
    scores = scored_pdf["normalized_score"]
    expected_effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (scores - scores.mean()),
    )
    assert {
        f"{kind}_{subject}": values
        for kind, subject, *values in collect_rows(effects_df)
    } == {
        name: [
            design[name].sum(),
            pytest.approx(scores[design[name] > 0].mean()),
            pytest.approx(scores.mean() + effect, abs=0.005),
        ]
        for name, effect in zip(design, expected_effects)
    }


def test_critic_effects_are_optimal_on_sample_data(spark, sample, reviews):
    assert_effects_are_optimal(models.critic_bias_model(spark, sample), reviews)


def test_critic_effects_are_optimal_with_hot_key_and_sparsely_connected_clusters(spark):
    rng = random.Random(2)
    rows = [
        (
            f"critic {cluster}.{rng.randrange(4)}",
            f"movie {cluster}.{rng.randrange(5)}",
            20.0 * cluster,
        )
        for cluster in range(5)
        for _ in range(40 * 3**cluster)
    ]
    rows += [
        (f"critic 0.{n % 4}", "hot", float(rng.randrange(100))) for n in range(2500)
    ]
    rows += [("critic 1.0", "hot", 0.0), (None, "hot", 5.0), ("silent", "hot", None)]
    columns = ["critic_name", "rt_id", "normalized_score"]
    effects_df = critic_bias.fit_critic_and_movie_effects(
        spark.createDataFrame(rows, columns)
    )
    assert_effects_are_optimal(effects_df, pd.DataFrame(rows, columns=columns))


def test_cross_fit_does_not_leak_groups_across_folds(spark):
    def predict_by_lookup(train_df, train_size, holdout_df):
        lookup_df = train_df.groupBy("unit").agg(F.max("label").alias("prediction"))
        return holdout_df.join(lookup_df, "unit", "left")

    df = spark.range(300).selectExpr(
        "id % 100 AS unit", "double(id) AS label", "0 AS features"
    )
    predictions_df = cross_fit(df, col("unit"), predict_by_lookup, folds=3, prior=0.0)
    assert (predictions_df.count(), predictions_df.dropna().count()) == (300, 0)


def test_winner_classifier_has_high_auc_on_held_out_films(
    spark, sample, financial, warehouse
):
    predictions_pdf = models.roi_winner_classifier(
        spark, sample, warehouse.root
    ).toPandas()
    assert dict(zip(predictions_pdf["id"], predictions_pdf["is_winner"])) == dict(
        zip(financial["id"], financial["roi"] > 1000)
    )
    probabilities = predictions_pdf["win_probability"].to_numpy()
    margins = (
        probabilities[predictions_pdf["is_winner"], None]
        - probabilities[~predictions_pdf["is_winner"]]
    )
    auc = (margins > 0).mean() + (margins == 0).mean() / 2
    assert auc > 0.8
    assert probabilities.mean() == pytest.approx(
        predictions_pdf["is_winner"].mean(), abs=0.02
    )
    assert float(
        read_csv_export(warehouse, "winner_model_quality")[0]["auc"]
    ) == pytest.approx(auc)


def test_score_estimator_beats_mean_baseline_on_held_out_reviews(
    spark, sample, reviews, warehouse
):
    predictions_pdf = models.review_score_estimator(
        spark, sample, warehouse.root
    ).toPandas()
    assert len(predictions_pdf) == len(reviews)
    assert predictions_pdf["estimated_score"].between(0, 100).all()
    scores = predictions_pdf["normalized_score"]
    mae = (scores - predictions_pdf["estimated_score"]).abs().mean()
    assert mae < 0.7 * (scores - scores.mean()).abs().mean()
    assert float(
        read_csv_export(warehouse, "score_model_error")[0]["mean_error"]
    ) == pytest.approx(mae)


def test_discovery_recovers_and_names_synthetic_subgenres(spark, tmp_path):
    topics = [
        "killer mask knife camp stalker babysitter prom hook",
        "ghost manor attic seance widow whisper mirror candle",
        "beast swamp claws hunter lair eggs tentacle cave",
        "zombie virus horde bunker outbreak medic barricade bite",
        "demon priest ritual coven curse relic altar exorcism",
    ]
    rng = random.Random(4)
    overviews = [
        f"A story of {', '.join(rng.sample(topics[n % 5].split(), 3))}."
        for n in range(600)
    ]
    films = [
        make_film(n, overview=text)
        for n, text in enumerate([*overviews, None, "", "Unrelated."])
    ]
    subgenres_df = models.overview_subgenre_discovery(
        spark, write_inputs(tmp_path, tmdb_films=films)
    )
    rows = sorted(collect_rows(subgenres_df))
    assert [row[2:] for row in rows[600:]] == [(None, None)] * 3
    assignments = {(film_id % 5, subgenre) for film_id, _, _, subgenre in rows[:600]}
    assert len(assignments) == 5
    assert all(
        set(name.split(", ")) <= set(topics[topic].split())
        for topic, name in assignments
    )


def test_discovery_recovers_rare_subgenre_with_large_vocabulary(spark, tmp_path):
    rng = random.Random(2)
    film_topics = [4 if film_id % 20 == 0 else film_id % 4 for film_id in range(4000)]
    topic_words = [
        ["".join(rng.choices("bcdfgklmnp", k=8)) for _ in range(260)] for _ in range(5)
    ]
    films = [
        make_film(n, overview=" ".join(rng.sample(topic_words[topic], 12)))
        for n, topic in enumerate(film_topics)
    ]
    subgenres_df = models.overview_subgenre_discovery(
        spark, write_inputs(tmp_path, tmdb_films=films)
    )
    assignments = {
        (film_topics[row.id], row.subgenre_id) for row in subgenres_df.collect()
    }
    assert sorted(subgenre for _, subgenre in assignments) == list(range(5))


@pytest.mark.parametrize("themes", [12, 24, 40])
def test_discovery_recovers_varying_numbers_of_subgenres(spark, tmp_path, themes):
    rng = random.Random(themes)
    topic_words = [
        ["".join(rng.choices("bcdfgklmnp", k=8)) for _ in range(30)]
        for _ in range(themes)
    ]
    films = [
        make_film(n, overview=" ".join(rng.sample(topic_words[n % themes], 10)))
        for n in range(80 * themes)
    ]
    folder = write_inputs(tmp_path, tmdb_films=films)
    subgenres_pdf = models.overview_subgenre_discovery(spark, folder).toPandas()
    contingency = pd.crosstab(
        subgenres_pdf["subgenre_id"], subgenres_pdf["id"] % themes
    )
    assert len(contingency) == themes and contingency.max(axis=1).sum() > 0.95 * len(
        films
    )


def test_discovered_subgenres_match_hand_labels(spark, sample):
    subgenres_df = models.overview_subgenre_discovery(spark, sample).selectExpr(
        "id film_id", "subgenre_id"
    )
    labelled_pdf = (
        subgenres_df.join(Study(spark, sample).subgenre_labels, "film_id")
        .dropna()
        .toPandas()
    )
    contingency = pd.crosstab(labelled_pdf["subgenre_id"], labelled_pdf["subgenre"])
    assert len(contingency) == 6 and contingency.max(axis=1).sum() > 0.88 * len(
        labelled_pdf
    )


def test_subgenre_classifier_is_accurate_and_calibrated(spark, sample, warehouse):
    predictions_pdf = (
        models.film_subgenre_classifier(spark, sample, warehouse.root)
        .toPandas()
        .set_index("id")
    )
    films_pdf = Study(spark, sample).films_clean.toPandas().set_index("id")
    assert (
        sorted(predictions_pdf.index) == sorted(films_pdf.index)
        and predictions_pdf["confidence"].between(0, 1).all()
    )
    labelled_pdf = predictions_pdf.dropna().join(
        films_pdf["overview"].dropna(), how="inner"
    )
    is_correct = labelled_pdf["hand_label"] == labelled_pdf["predicted_subgenre"]
    assert is_correct.mean() > 0.88
    assert labelled_pdf["confidence"].mean() == pytest.approx(
        is_correct.mean(), abs=0.06
    )
    assert (
        len(read_csv_export(warehouse, "subgenre_model_quality"))
        == predictions_pdf["hand_label"].nunique() + 1
    )


def test_film_prediction_does_not_depend_on_its_own_label(spark, sample):
    study = Study(spark, sample)
    baseline = (
        predict_subgenres(study.films_clean, study.subgenre_labels).dropna().first()
    )
    relabel_expr = expr(f"IF(film_id = {baseline.id}, 'other', subgenre)")
    predictions_df = predict_subgenres(
        study.films_clean, study.subgenre_labels.withColumn("subgenre", relabel_expr)
    )
    assert predictions_df.where(f"id = {baseline.id}").first() == (
        baseline.id,
        "other",
        *baseline[2:],
    )


def test_subgenre_performance_matches_pandas_aggregation(
    spark, sample, financial, reviews
):
    films_pdf = (
        models.overview_subgenre_discovery(spark, sample).toPandas().set_index("id")
    )
    reception_pdf = Study(spark, sample).reception_films.toPandas().set_index("id")
    mean_scores = (
        reviews.groupby(["rt_id", "is_top_critic"])["normalized_score"].mean().unstack()
    )
    films_pdf["roi"] = financial.set_index("id")["roi"].where(lambda roi: roi <= 10_000)
    films_pdf["delta"] = reception_pdf["critic_audience_delta"]
    films_pdf["gap"] = reception_pdf["rt_id"].map(
        mean_scores[True] - mean_scores[False]
    )
    expected_pdf = films_pdf.groupby("subgenre", dropna=False).agg(
        {"title": "size", **dict.fromkeys(["roi", "delta", "gap"], ["count", "mean"])}
    )
    actual_pdf = (
        models.overview_subgenre_performance(spark, sample)
        .toPandas()
        .set_index("subgenre")
    )
    np.testing.assert_allclose(actual_pdf.sort_index(), expected_pdf.sort_index())


def make_synthetic_tables(sign: int, top_level: int = 80) -> dict:
    """Build synthetic catalogues where every assumption holds (sign=1) or is reversed (sign=-1)."""
    rng = random.Random(6)
    tables = {
        name: [] for name in ("films", "titles", "ratings", "listings", "reviews")
    }
    for film_id in range(3000):
        year, month = 1980 + film_id % 30, rng.randint(1, 12)
        is_elevated = rng.random() < (0.8 if year // 3 % 2 else 0.2)
        is_low_budget, is_major, is_english = (rng.random() < 0.5 for _ in range(3))
        tomato_meter = round(
            rng.gauss(60 + sign * (10 * is_elevated - 5 * is_english - 2), 4)
        )
        budget = round(
            1e7 * math.exp(0.4 * (0.5 - is_low_budget) + 0.3 * sign * (is_major - 0.5))
        )
        roi_effect = (
            {10: 4, 11: 2}.get(month, 0)
            + is_low_budget
            - 1.5 * is_major
            - 2 * (tomato_meter > 60)
        )
        title = f"Film {film_id}"
        slug = f"film-{film_id}"
        date = f"{year}-{month:02}-01"
        tables["films"].append(
            make_film(
                film_id,
                release_date=date,
                budget=budget,
                revenue=round(
                    budget * math.exp(rng.gauss(1 + sign * roi_effect / 10, 0.05))
                ),
                genre_ids="27|18" if is_elevated else "27|53",
                original_language="en" if is_english else "ko",
            )
        )
        tables["titles"].append(
            make_imdb_title(f"tt{film_id}", title, start_year=str(year))
        )
        tables["ratings"].append(imdb_rating(f"tt{film_id}"))
        tables["listings"].append(
            make_listing(
                slug,
                title,
                release_date_theaters=date,
                tomato_meter=str(tomato_meter),
                distributor="major" if is_major else "independent",
            )
        )
        top_critic_score = str(
            round(rng.gauss(top_level + sign * (4 if is_elevated else -4), 3))
        )
        tables["reviews"].append(make_review(slug, None))
        tables["reviews"].append(
            make_review(
                slug, None, is_top_critic="True", original_score=top_critic_score
            )
        )
    return {
        "tmdb_films": tables["films"],
        "imdb_title_basics": tables["titles"],
        "imdb_title_ratings": tables["ratings"],
        "rt_movie_listings": tables["listings"],
        "rt_critic_reviews": tables["reviews"],
        "distributor_tiers": [
            {"distributor": tier, "tier": tier} for tier in ("major", "independent")
        ],
        "cultural_timeline": [
            {"event_id": year, "event_name": "Event", "start_year": year + (sign < 0)}
            for year in range(1980, 2010, 3)
        ],
    }


@pytest.mark.parametrize(("sign", "verdict"), [(1, "confirmed"), (-1, "rejected")])
def test_assumption_verdicts_match_synthetic_effects(spark, tmp_path, sign, verdict):
    evidence_df = models.core_assumption_evidence(
        spark, write_inputs(tmp_path, **make_synthetic_tables(sign))
    )
    evidence_pdf = evidence_df.toPandas()
    assert set(evidence_pdf["claim"]) == {claim.claim for claim in assumptions.CLAIMS}
    assert (sign * evidence_pdf["t_value"] > 2).all()
    verdicts_df = assumptions.verdicts(
        spark.createDataFrame(evidence_pdf, evidence_df.schema)
    )
    assert sorted(collect_rows(verdicts_df.select("assumption_no", "verdict"))) == [
        (assumption_no, verdict) for assumption_no in range(1, 8)
    ]


def test_reward_claim_is_rejected_when_top_critics_score_all_films_lower(
    spark, tmp_path
):
    folder = write_inputs(tmp_path, **make_synthetic_tables(1, top_level=70))
    verdict_row = (
        models.core_assumption_verdicts(spark, folder)
        .where("assumption_no = 4")
        .first()
    )
    assert verdict_row[2:5] == (
        "rejected",
        "contradicted",
        "top_critics_reward_elevated",
    )


def test_empty_input_rejects_all_assumptions_as_no_data(spark, tmp_path):
    verdicts_df = models.core_assumption_verdicts(spark, write_inputs(tmp_path))
    assert (
        collect_rows(verdicts_df.select("verdict", "reason"))
        == [("rejected", "no data")] * 7
    )
