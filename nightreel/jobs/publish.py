"""Publish the analysis tables for the study's seven research questions in one run."""

from functools import partial

from pyspark.sql import DataFrame

from nightreel import schemas
from nightreel.concurrency import run_concurrently
from nightreel.plans import finance, reception, trends
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import materialize
from nightreel.study import Study


def build_analysis_tables(study: Study) -> dict[str, DataFrame]:
    """Return the ten result tables by name. Shared cleaning and record linkage run only once."""
    study.inputs.check(schemas.DISTRIBUTOR_TIERS, schemas.CULTURAL_TIMELINE)
    reception_films = materialize(study.reception_films)
    films = study.films_with_rt
    financial_films = study.distributed_films
    genres, rules = study.genres, study.rules
    cycles = trends.compute_subgenre_cycles(films, genres)
    return {
        "roi_by_budget_tier": finance.summarise_roi(
            financial_films, ["budget_tier"], rules
        ),
        "release_month_performance": finance.summarise_by_month(financial_films, rules),
        "genre_divergence": reception.compute_genre_divergence(reception_films, genres),
        "genre_divergence_finance": reception.compare_divergence_and_finance(
            reception_films, genres, rules
        ),
        "top_critic_effect": reception.compute_top_critic_effect(
            reception_films, study.joinable_reviews, genres
        ),
        "distributor_tier_performance": finance.summarise_by_distributor_tier(
            financial_films, rules=rules
        ),
        "timeline_overlay": trends.overlay_timeline(cycles, study.timeline),
        "production_geography": trends.compute_country_share(films),
        "divergence_by_language": reception.compute_language_divergence(
            reception_films
        ),
        "divergence_by_country": reception.compute_country_divergence(reception_films),
    }


def publish_analyses(study: Study, warehouse: Warehouse) -> DataFrame:
    """Overwrite the result tables and return their stored row counts."""
    tables = build_analysis_tables(study)
    run_concurrently(
        study.spark, (partial(warehouse.save, *args) for args in tables.items())
    )
    return warehouse.row_counts(list(tables))
