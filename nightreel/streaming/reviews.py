"""Streaming jobs over raw RT reviews. The movie allowlist is fixed when a job starts."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide

from nightreel.functions.shipping import shipped
from nightreel.functions.statistics import percentage
from nightreel.operators.joins import Allowlist
from nightreel.plans import rt
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.schemas import BIGINT, BOOLEAN, DOUBLE, RT_REVIEW, TEXT, record
from nightreel.sources.keyed_table import KeyedTable
from nightreel.sources.warehouse import Warehouse
from nightreel.streaming.job import StreamJob

MONTHLY_SCORES = record(
    review_month=TEXT,
    is_top_critic=BOOLEAN,
    reviews=BIGINT,
    scored=BIGINT,
    avg_score=DOUBLE,
    points=DOUBLE,
)


def review_ingest(
    reviews: DataFrame,
    allowlist: Allowlist,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that cleans and appends reviews. The file sink log ensures exactly-once output."""
    name = "rt_reviews_live"
    path = warehouse.path(name)
    cleaned_reviews = rt.clean_reviews(reviews, allowlist, rules)
    writer = cleaned_reviews.writeStream.format("parquet").option("path", path)
    return StreamJob(
        name,
        warehouse,
        writer,
        lambda: warehouse.spark.read.schema(RT_REVIEW).parquet(path),
    )


def build_running_tomatometer_job(
    reviews: DataFrame, allowlist: Allowlist, warehouse: Warehouse
) -> StreamJob:
    """Build a job that maintains each movie's fresh percentage over deduplicated reviews.

    State is keyed per review, so a heavily reviewed movie is spread across all partitions.
    Aggregates are maintained for every movie and the allowlist is applied at read time, so a
    movie that is allowlisted later immediately includes all its earlier reviews.
    """
    name = "running_tomatometer"
    verdicts = (
        rt.standardise_reviews(reviews)
        .filter("rt_id IS NOT NULL AND review_state IN ('fresh', 'rotten')")
        .selectExpr("rt_id", "review_id", "review_state = 'fresh' AS is_fresh")
    )
    deduplicated = (
        verdicts.filter("review_id IS NOT NULL")
        .mapInArrow(_deduplicate_per_batch, verdicts.schema)
        .dropDuplicates()
    )
    movie_stats = (
        deduplicated.unionByName(verdicts.filter("review_id IS NULL"))
        .groupBy("rt_id")
        .agg(count("*").alias("reviews"), count_if("is_fresh").alias("fresh"))
        .withColumn("fresh_pct", percentage("fresh", "reviews"))
    )
    table = KeyedTable(
        warehouse.spark, warehouse.path(name), movie_stats.schema, ["rt_id"]
    )
    writer = movie_stats.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(name, warehouse, writer, lambda: allowlist.keep(table.read()))


def monthly_critic_scores(
    reviews: DataFrame,
    allowlist: Allowlist,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that maintains review count and mean score by month and top-critic status.

    Late reviews update past months. Each batch is merged into the totals from before that batch,
    so replays are idempotent. This keeps the stream stateless, which lets Spark split a skewed
    movie key in the allowlist join.
    """
    name = "monthly_critic_scores"
    keys = ["review_month", "is_top_critic"]
    sum_columns = ["reviews", "scored", "points"]
    table = KeyedTable(warehouse.spark, warehouse.path(name), MONTHLY_SCORES, keys)
    deltas = rt.clean_reviews(reviews, allowlist, rules).selectExpr(
        "left(string(creation_date), 7) AS review_month",
        "is_top_critic",
        "1L AS reviews",
        "bigint(normalized_score IS NOT NULL) AS scored",
        "normalized_score AS points",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined = batch_df.unionByName(
            table.read(before=batch_id).select(*keys, *sum_columns)
        )
        totals = combined.groupBy(keys).agg(
            *(F.sum(column).alias(column) for column in sum_columns)
        )
        table.replace(
            totals.withColumn("avg_score", try_divide("points", "scored")), batch_id
        )

    writer = deltas.writeStream.foreachBatch(merge_batch)
    return StreamJob(name, warehouse, writer, lambda: table.read().drop("points"))


@shipped
def _deduplicate_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, as streaming `dropDuplicates` does not."""
    for batch in batches:
        distinct_rows = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct_rows.to_batches()
