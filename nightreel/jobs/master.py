"""Write the master catalogue, its crosswalk and the ambiguous clusters that need manual review."""

from pyspark.sql import DataFrame

from nightreel.concurrency import run_concurrently
from nightreel.plans import linkage, master
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import discard, materialize
from nightreel.study import LINKED_INPUTS, Study


def store_master_catalogue(study: Study, warehouse: Warehouse) -> DataFrame:
    """Overwrite `film_master`, `film_crosswalk` and `ambiguous_films`, and return `film_master`."""
    study.check(*LINKED_INPUTS)
    films = study.films_raw
    titles = study.imdb_titles
    listings = study.rt_listings
    clusters, ratings = run_concurrently(
        study.spark,
        [
            lambda: linkage.identity_clusters(films, titles, listings),
            lambda: study.imdb_ratings,
        ],
    )
    records = master.union_source_records(films, titles, ratings, listings)
    members = materialize(
        records.join(clusters.select("record_id", "cluster_id"), "record_id")
    )
    catalogue = warehouse.save("film_master", master.build_master_records(members))
    ambiguous_members = master.find_ambiguous_members(members, catalogue)
    run_concurrently(
        study.spark,
        [
            lambda: warehouse.save("film_crosswalk", master.build_crosswalk(members)),
            lambda: warehouse.report("ambiguous_films", ambiguous_members),
        ],
    )
    discard(members)
    return catalogue
