"""The library's main entry point: defines a study's tables and their dependencies."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nightreel import schemas
from nightreel.concurrency import run_concurrently
from nightreel.functions.genres import GenreBook
from nightreel.operators.joins import Allowlist
from nightreel.plans import combined, crawl, deliveries, finance, imdb, rt, tmdb
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.inputs import InputCatalog
from nightreel.sources.ledger import BatchLedger
from nightreel.sources.run_log import Run
from nightreel.sources.warehouse import Warehouse
from nightreel.sources.workspace import materialize

LOOKUP_FOLDER = "lookups"
RULES_TABLE = f"{LOOKUP_FOLDER}/rules"

LINKED_INPUTS = (
    schemas.TMDB_FILMS,
    schemas.IMDB_TITLE_BASICS,
    schemas.IMDB_TITLE_RATINGS,
    schemas.RT_MOVIE_LISTINGS,
)


class UnfitWarehouseError(ValueError):
    """Raised when a warehouse is partially refreshed or was built with different cleaning rules."""


class Study:
    """Lazily derives cleaned tables from a folder of raw inputs."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.inputs = InputCatalog(spark, folder)
        self.rules = rules

    @staticmethod
    def open(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> "Study":
        """Open a study over the folder's raw inputs, falling back to its refreshed warehouse."""
        study = Study(spark, folder, rules)
        warehouse = Warehouse(spark, folder)
        last_refresh = Run.latest(warehouse)
        if last_refresh is None or study.inputs.find(schemas.TMDB_FILMS):
            return study
        if not last_refresh.is_finished:
            raise UnfitWarehouseError(f"the last refresh of {folder} has not finished")
        return StoredStudy(warehouse, rules)

    def check(self, *sources: schemas.Source) -> None:
        """Validate the genre list and the given inputs to fail fast before any write."""
        run_concurrently(
            self.spark,
            [lambda: self.genres.target, lambda: self.inputs.check(*sources)],
        )

    @cached_property
    def genres(self) -> GenreBook:
        """The genre lookup from the inputs, defaulting to TMDB's genres."""
        if self.inputs.find(schemas.GENRE_CODES):
            return GenreBook.from_table(
                self.inputs.table(schemas.GENRE_CODES), self.rules
            )
        return GenreBook(rules=self.rules)

    @property
    def distributor_tiers(self) -> DataFrame:
        """The analyst's list of major, mid and independent distributors."""
        return self.inputs.table(schemas.DISTRIBUTOR_TIERS)

    @property
    def timeline(self) -> DataFrame:
        """The analyst's list of cultural events."""
        return self.inputs.table(schemas.CULTURAL_TIMELINE)

    @property
    def collection(self) -> DataFrame:
        """The raw TMDB collection, including duplicate ids."""
        return self.inputs.table(schemas.TMDB_FILMS)

    @property
    def pages(self) -> DataFrame:
        """The discovery pages saved by a crawl."""
        return self.inputs.spread_table(schemas.TMDB_PAGES)

    @property
    def details(self) -> DataFrame:
        """The film detail responses saved by a crawl."""
        return self.inputs.spread_table(schemas.TMDB_DETAILS)

    @property
    def subgenre_labels(self) -> DataFrame:
        """Manually assigned subgenre labels for a subset of films."""
        return self.inputs.table(schemas.FILM_SUBGENRE_LABELS)

    @property
    def raw_titles(self) -> DataFrame:
        """The raw IMDb titles."""
        return self.inputs.table(schemas.IMDB_TITLE_BASICS)

    @property
    def raw_listings(self) -> DataFrame:
        """The raw scraped RT listings."""
        return self.inputs.table(schemas.RT_MOVIE_LISTINGS)

    @property
    def raw_ratings(self) -> DataFrame:
        """The raw IMDb ratings."""
        return self.inputs.table(schemas.IMDB_TITLE_RATINGS)

    @property
    def raw_reviews(self) -> DataFrame:
        """The raw scraped RT reviews."""
        return self.inputs.table(schemas.RT_CRITIC_REVIEWS)

    @property
    def landed_files(self) -> DataFrame:
        """Incremental deliveries, one file per row."""
        return self.inputs.spread_table(schemas.LANDED_FILES)

    @cached_property
    def discovered_films(self) -> DataFrame:
        """One record per film that the crawl found."""
        return crawl.discovered_films(self.pages)

    @cached_property
    def film_details(self) -> DataFrame:
        """The flattened detail fields of each film with a crawl response."""
        return crawl.flatten_details(self.details)

    @cached_property
    def films_raw(self) -> DataFrame:
        """The TMDB films, deduplicated by id."""
        return tmdb.deduplicate_films(self.collection)

    @cached_property
    def films_clean(self) -> DataFrame:
        """Released films that have a date and title and meet the vote threshold."""
        return tmdb.clean_films(self.films_raw, self.rules)

    @cached_property
    def films_financial(self) -> DataFrame:
        """Cleaned films with a valid budget and revenue, plus their ROI, decade and tier."""
        return tmdb.select_financial_films(self.films_clean, self.rules)

    @cached_property
    def imdb_titles(self) -> DataFrame:
        """All IMDb titles, with typed columns and an `in_genre` flag."""
        return imdb.standardise_titles(self.raw_titles, self.genres)

    @cached_property
    def imdb_pairs(self) -> imdb.IdMatchResult:
        """In-genre IMDb titles joined to ratings by id, plus the unmatched rows of both sides."""
        return imdb.match_by_id(self.imdb_titles, self.raw_ratings)

    @cached_property
    def imdb_links(self) -> DataFrame:
        """Every in-genre IMDb title, with the method used to match its rating."""
        return imdb.link_ratings(self.imdb_pairs, self.rules)

    @cached_property
    def imdb_links_with_suggestions(self) -> DataFrame:
        """`imdb_links` with near-match suggestions, which require a wider search."""
        return imdb.link_ratings(self.imdb_pairs, self.rules, suggest=True)

    @cached_property
    def imdb_ratings(self) -> DataFrame:
        """In-genre IMDb titles that have a rating."""
        return imdb.select_rated_titles(self.imdb_links, self.genres)

    @cached_property
    def rt_listings(self) -> DataFrame:
        """All RT listings, with their year and an `in_genre` flag."""
        return rt.standardise_listings(self.raw_listings, self.genres, self.rules)

    @cached_property
    def rt_movies(self) -> DataFrame:
        """In-genre RT movies, deduplicated by title and year."""
        return rt.clean_movies(self.rt_listings, self.genres, self.rules)

    @cached_property
    def rt_movie_ids(self) -> DataFrame:
        """The ids of in-genre RT listings, taken before the listings are deduplicated."""
        return rt.get_movie_ids(self.rt_listings)

    @cached_property
    def review_allowlist(self) -> Allowlist:
        """The allowlist of `rt_movie_ids` used to filter reviews."""
        return Allowlist.of(self.rt_movie_ids)

    @cached_property
    def rt_reviews(self) -> DataFrame:
        """Reviews of in-genre movies, with typed columns."""
        return rt.clean_reviews(self.raw_reviews, self.review_allowlist, self.rules)

    @cached_property
    def joinable_reviews(self) -> DataFrame:
        """A superset of `rt_reviews` for joins to movies, which make the allowlist redundant."""
        return rt.cast_reviews(
            rt.standardise_reviews(self.raw_reviews), rules=self.rules
        )

    @cached_property
    def films_with_rt(self) -> DataFrame:
        """Cleaned films joined to RT movies. Materialized because most callers read it twice."""
        return materialize(combined.films_with_rt(self.films_clean, self.rt_movies))

    @cached_property
    def films_combined(self) -> DataFrame:
        """The combined view of the TMDB, IMDb and RT catalogues."""
        films = self.link_catalogues()
        return combined.films_combined(films, self.imdb_ratings_of(films), self.rules)

    @cached_property
    def reception_films(self) -> DataFrame:
        """Deduplicated films that have both RT scores and meet the IMDb vote threshold."""
        films = combined.filter_scored_films(self.link_catalogues())
        return combined.reception_films(films, self.imdb_ratings_of(films), self.rules)

    @cached_property
    def distributed_films(self) -> DataFrame:
        """The financial films with the `tier` of their distributor."""
        financial_films = tmdb.select_financial_films(self.films_with_rt, self.rules)
        return finance.with_distributor_tier(financial_films, self.distributor_tiers)

    def link_catalogues(self) -> DataFrame:
        """Return `films_with_rt`, running the independent IMDb id match concurrently."""
        self.check(*LINKED_INPUTS)
        films, _ = run_concurrently(
            self.spark, [lambda: self.films_with_rt, lambda: self.imdb_pairs]
        )
        return films

    def imdb_ratings_of(self, films: DataFrame) -> DataFrame:
        """Return at least the `imdb_ratings` rows that can join to `films`, searching only those."""
        links = imdb.link_ratings(
            imdb.prune_unrated_titles(self.imdb_pairs, films), self.rules
        )
        return imdb.select_rated_titles(links, self.genres)


class IncrementalStudy(Study):
    """A study that merges a warehouse's incremental deliveries into its IMDb dumps and reviews.

    If `imdb_ids` is given, titles and ratings are filtered to those ids.
    """

    def __init__(
        self, study: Study, warehouse: Warehouse, imdb_ids: Allowlist | None = None
    ):
        super().__init__(study.spark, study.inputs.folder, study.rules)
        self.inputs = study.inputs
        self.genres = study.genres
        self._ledger = BatchLedger(warehouse)
        self._imdb_ids = imdb_ids

    @property
    def raw_titles(self) -> DataFrame:
        """The latest delivered version of each IMDb title."""
        return self._enlarged(
            super().raw_titles, "imdb_basics", self._with_replacements
        )

    @property
    def raw_ratings(self) -> DataFrame:
        """The latest delivered version of each IMDb rating."""
        return self._enlarged(
            super().raw_ratings, "imdb_ratings", self._with_replacements
        )

    @property
    def raw_reviews(self) -> DataFrame:
        """The scraped reviews plus those from incremental deliveries."""
        return self._enlarged(
            super().raw_reviews, "rt_reviews", deliveries.with_additions
        )

    def _enlarged(self, base_df: DataFrame, feed: str, merge: Callable) -> DataFrame:
        return (
            merge(base_df, self._ledger.table(feed))
            if self._ledger.batches
            else base_df
        )

    def _with_replacements(self, *tables: DataFrame) -> DataFrame:
        filtered_tables = map(self._imdb_ids.keep, tables) if self._imdb_ids else tables
        return deliveries.upsert_imdb_records(*filtered_tables)


def _stored(table_name: str) -> cached_property:
    return cached_property(lambda study: study.warehouse.table(table_name))


class StoredStudy(Study):
    """Reads the cleaned tables written by a full refresh, so analyses can skip cleaning."""

    films_raw = _stored("films_raw")
    films_clean = _stored("films_clean")
    films_financial = _stored("films_financial")
    imdb_ratings = _stored("imdb_ratings")
    rt_movies = _stored("rt_movies")
    rt_movie_ids = _stored("rt_movie_ids")
    rt_reviews = _stored("rt_reviews")
    joinable_reviews = _stored("rt_reviews")

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES):
        super().__init__(warehouse.spark, warehouse.path(LOOKUP_FOLDER), rules)
        self.warehouse = warehouse
        stored_rules = warehouse.table(RULES_TABLE).first().asDict()
        mismatches = [
            f"{name}={stored_rules[name]}"
            for name in stored_rules
            if stored_rules[name] != rules.cleaning[name]
        ]
        if mismatches:
            raise UnfitWarehouseError(
                f"{warehouse.root} was cleaned with {', '.join(mismatches)}"
            )

    @cached_property
    def films_combined(self) -> DataFrame:
        """The stored view, or a recomputed join if an interrupted job left the view stale."""
        if self.warehouse.is_stale(combined.VIEW_NAME, combined.VIEW_SOURCES):
            return combined.films_combined(
                self.films_with_rt, self.imdb_ratings, self.rules
            )
        return self.warehouse.table(combined.VIEW_NAME)

    def link_catalogues(self) -> DataFrame:
        """Return `films_with_rt`. IMDb ratings are already stored and need no matching."""
        return self.films_with_rt

    def imdb_ratings_of(self, films: DataFrame) -> DataFrame:
        """Return all stored ratings, a superset of those that can join to `films`."""
        return self.imdb_ratings
