"""Explicit schemas for all input and cleaned tables. Schemas are never inferred from text."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()
BINARY = BinaryType()

LINE_NO = "line_no"


def record(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields followed by nullable `name=type` columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def build_string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return record(**dict.fromkeys(names, TEXT))


# Cleaned tables

FILM = record(
    id=BIGINT,
    title=TEXT,
    release_date=TEXT,
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=BIGINT,
    original_language=TEXT,
    overview=TEXT,
    genre_ids=TEXT,
    budget=BIGINT,
    revenue=BIGINT,
    runtime=DOUBLE,
    production_companies=TEXT,
    production_countries=TEXT,
    spoken_languages=TEXT,
    status=TEXT,
)
DISCOVERY_FIELDS = FILM.names[:9]
DETAIL_FIELDS = FILM.names[9:]

IMDB_BASICS = record(
    imdb_id=TEXT,
    title=TEXT,
    release_date_year=INT,
    genre_ids=TEXT,
    runtime=DOUBLE,
    overview=TEXT,
    original_language=TEXT,
    popularity=DOUBLE,
    production_companies=TEXT,
    production_countries=TEXT,
    spoken_languages=TEXT,
    status=TEXT,
    budget=BIGINT,
    revenue=BIGINT,
)

IMDB_RATINGS = record(
    imdb_id=TEXT,
    title=TEXT,
    release_date_year=INT,
    vote_average=DOUBLE,
    vote_count=BIGINT,
)

RT_MOVIE = record(
    rt_id=TEXT,
    title=TEXT,
    release_date=TEXT,
    release_date_year=INT,
    runtime=DOUBLE,
    rating=TEXT,
    rating_contents=TEXT,
    original_language=TEXT,
    genre_ids=TEXT,
    audience_score=DOUBLE,
    tomatometer=DOUBLE,
    director=TEXT,
    writer=TEXT,
    distributor=TEXT,
    revenue=DOUBLE,
    sound_mix=TEXT,
)

RT_REVIEW = record(
    rt_id=TEXT,
    review_id=TEXT,
    creation_date=TIMESTAMP,
    critic_name=TEXT,
    is_top_critic=BOOLEAN,
    original_score=TEXT,
    normalized_score=DOUBLE,
    review_state=TEXT,
    publication_name=TEXT,
    review_text=TEXT,
    score_sentiment=TEXT,
    review_url=TEXT,
)

_LOG_ENTRY = build_string_schema("error_type", "details")

# Tables and reports written by a warehouse refresh.
OUTPUT_SCHEMAS = {
    "films_raw": FILM,
    "films_clean": FILM,
    "films_financial": record(*FILM, roi=DOUBLE, decade=TEXT, budget_tier=TEXT),
    "film_genres": record(film_id=BIGINT, genre_id=INT, genre_name=TEXT),
    "imdb_basics": IMDB_BASICS,
    "imdb_ratings": IMDB_RATINGS,
    "imdb_rejects": record(
        *build_string_schema("imdb_id", "original_title"), *_LOG_ENTRY
    ),
    "imdb_unmatched": record(*build_string_schema("imdb_id", "title"), *_LOG_ENTRY),
    "fuzzy_review": record(imdb_id=TEXT, title=TEXT, best_match=TEXT, score=DOUBLE),
    "rt_movies": RT_MOVIE,
    "rt_rejects": record(*build_string_schema("rt_id", "original_title"), *_LOG_ENTRY),
    "rt_missing_year": record(*build_string_schema("rt_id", "title"), *_LOG_ENTRY),
    "rt_reviews": RT_REVIEW,
    "films_combined": record(
        *FILM[:3],
        release_year=INT,
        release_month=INT,
        original_language=TEXT,
        production_countries=TEXT,
        budget=BIGINT,
        revenue=BIGINT,
        roi=DOUBLE,
        imdb_id=TEXT,
        imdb_vote_average=DOUBLE,
        imdb_vote_count=BIGINT,
        rt_id=TEXT,
        tomatometer=DOUBLE,
        audience_score=DOUBLE,
        distributor=TEXT,
        critic_audience_delta=DOUBLE,
        in_reception=BOOLEAN,
    ),
}

# JSON response bodies saved by the TMDB crawler

PAGE_RESULT = record(*FILM[:8], genre_ids=ArrayType(INT))

DETAIL_BODY = record(
    budget=BIGINT,
    revenue=BIGINT,
    runtime=DOUBLE,
    status=TEXT,
    production_companies=ArrayType(record(name=TEXT)),
    production_countries=ArrayType(record(iso_3166_1=TEXT)),
    spoken_languages=ArrayType(record(iso_639_1=TEXT)),
)


def build_page_body_schema(fields: list[str]) -> StructType:
    """Build a discovery page schema pruned to the given result fields to avoid parsing the rest."""
    result_schema = record(*(PAGE_RESULT[name] for name in fields))
    return record(total_results=INT, results=ArrayType(result_schema))


# Inputs


@dataclass(frozen=True)
class Source:
    """Definition of an input table.

    Attributes:
        name: table name in the input folder, without the file extension.
        schema: columns to read. Missing columns are filled with nulls unless required or optional.
        required: columns that must be present for the table to pass validation.
        headers: mapping of column name to delimited file header, where the two differ.
        optional: extra columns that are omitted if the input does not contain them.
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def file_headers(self) -> dict[str, str]:
        """Mapping of column name to header for all delimited file columns, in schema order."""
        return {
            name: self.headers.get(name, name)
            for name in self.schema.names
            if name != LINE_NO
        }

    @property
    def required_headers(self) -> list[str]:
        """Sorted list of headers that a delimited file must contain."""
        return sorted(
            header
            for name, header in self.file_headers.items()
            if name in self.required
        )


TMDB_FILMS = Source(
    "tmdb_films",
    record(StructField("id", BIGINT, nullable=False), *FILM[1:], line_no=BIGINT),
    required=(*FILM.names, LINE_NO),
)

TMDB_PAGES = Source(
    "tmdb_pages",
    record(
        fetch_no=BIGINT,
        sweep=TEXT,
        sweep_year=INT,
        page_no=INT,
        fetched_at=TIMESTAMP,
        body=TEXT,
    ),
    required=("fetch_no", "sweep", "body"),
)

TMDB_DETAILS = Source(
    "tmdb_details",
    record(
        fetch_no=BIGINT,
        film_id=BIGINT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    required=("fetch_no", "film_id", "http_status", "body"),
)

IMDB_TITLE_BASICS = Source(
    "imdb_title_basics",
    build_string_schema(
        "tconst",
        "title_type",
        "primary_title",
        "original_title",
        "is_adult",
        "start_year",
        "end_year",
        "runtime_minutes",
        "genres",
    ),
    required=("tconst", "primary_title", "start_year", "genres"),
    headers={
        "title_type": "titleType",
        "primary_title": "primaryTitle",
        "original_title": "originalTitle",
        "is_adult": "isAdult",
        "start_year": "startYear",
        "end_year": "endYear",
        "runtime_minutes": "runtimeMinutes",
    },
)

IMDB_TITLE_RATINGS = Source(
    "imdb_title_ratings",
    build_string_schema("tconst", "average_rating", "num_votes", "title"),
    required=("tconst", "average_rating", "num_votes"),
    headers={"average_rating": "averageRating", "num_votes": "numVotes"},
    optional=("title",),
)

RT_MOVIE_LISTINGS = Source(
    "rt_movie_listings",
    record(
        *build_string_schema(
            "id",
            "title",
            "audience_score",
            "tomato_meter",
            "rating",
            "rating_contents",
            "release_date_theaters",
            "runtime_minutes",
            "genre",
            "original_language",
            "director",
            "writer",
            "box_office",
            "distributor",
            "sound_mix",
        ),
        line_no=BIGINT,
    ),
    required=("id", "title", "release_date_theaters", "genre", LINE_NO),
    headers={
        "audience_score": "audienceScore",
        "tomato_meter": "tomatoMeter",
        "rating_contents": "ratingContents",
        "release_date_theaters": "releaseDateTheaters",
        "runtime_minutes": "runtimeMinutes",
        "original_language": "originalLanguage",
        "box_office": "boxOffice",
        "sound_mix": "soundMix",
    },
)

# "publicatioName" is misspelled in the source data.
RT_CRITIC_REVIEWS = Source(
    "rt_critic_reviews",
    build_string_schema(
        "id",
        "review_id",
        "creation_date",
        "critic_name",
        "is_top_critic",
        "original_score",
        "review_state",
        "publicatio_name",
        "review_text",
        "score_sentiment",
        "review_url",
    ),
    required=("id", "creation_date", "is_top_critic", "original_score"),
    headers={
        "review_id": "reviewId",
        "creation_date": "creationDate",
        "critic_name": "criticName",
        "is_top_critic": "isTopCritic",
        "original_score": "originalScore",
        "review_state": "reviewState",
        "publicatio_name": "publicatioName",
        "review_text": "reviewText",
        "score_sentiment": "scoreSentiment",
        "review_url": "reviewUrl",
    },
)

LANDED_FILES = Source(
    "landed_files",
    record(file_name=TEXT, feed=TEXT, landed_at=TIMESTAMP, file_bytes=BINARY),
    required=("file_name", "feed", "file_bytes"),
)

GENRE_CODES = Source(
    "genre_codes",
    build_string_schema("genre_code", "genre_name", "source_label"),
    required=("genre_code", "genre_name", "source_label"),
)

DISTRIBUTOR_TIERS = Source(
    "distributor_tiers",
    build_string_schema("distributor", "tier"),
    required=("distributor", "tier"),
)

FILM_SUBGENRE_LABELS = Source(
    "film_subgenre_labels",
    record(film_id=BIGINT, subgenre=TEXT),
    required=("film_id", "subgenre"),
)

CULTURAL_TIMELINE = Source(
    "cultural_timeline",
    record(event_id=BIGINT, event_name=TEXT, start_year=INT, end_year=INT),
    required=("event_id", "event_name", "start_year", "end_year"),
)

# Maps each delivery feed to its source table.
FEEDS = {
    "imdb_basics": IMDB_TITLE_BASICS,
    "imdb_ratings": IMDB_TITLE_RATINGS,
    "rt_reviews": RT_CRITIC_REVIEWS,
    "tmdb_films": TMDB_FILMS,
}

# Combined schema of both IMDb dumps after conversion to CSV.
CONVERTED_DUMP = build_string_schema(
    "feed", *IMDB_TITLE_BASICS.schema.names, "average_rating", "num_votes"
)
