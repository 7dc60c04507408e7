"""An exact best-match join on text similarity.

Two texts are compared with their words sorted. With lengths m and n and a longest common
subsequence of length L, their score is 200 L / (m + n), from 0 to 100.

This is a prefix-filter join based on Vernica, Carey and Li (2010). It has no false negatives:

1. Each side is deduplicated by text, so duplicates add no search cost.
2. A score threshold limits how many characters can go unmatched, so the rarest character a matching
   pair shares is among the rarest few of each text. A second "e" counts as a separate character.
3. Texts are shuffled by those characters, salted on both sides into tiles of bounded size.
4. Each tile indexes its candidates by their remaining characters and scores only the few pairs with
   enough overlap. Each task emits only the best match per text.
5. The search is best-first. The more characters a text must leave unmatched in a tile, the lower
   its maximum score there. Each text probes its most promising tiles first, and probes the others
   only if they can still reach its updated threshold.
"""

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from nightreel.functions.literals import typed_literal
from nightreel.functions.text import sorted_words
from nightreel.operators.conform import union_all
from nightreel.operators.dedup import first_per_key
from nightreel.operators.joins import skew_join
from nightreel.operators.letter_index import NUM_SLOTS
from nightreel.operators.tile_search import SearchMetrics, best_in_tiles
from nightreel.schemas import DOUBLE, TEXT, record
from nightreel.sources.workspace import discard, materialize, materialize_and_measure

log = logging.getLogger(__name__)

TILE_ROWS = 32_768
CASCADE_MIN_PAIRS = 10**10

# Selects the tiles a text probes in each round, by how many characters must go unmatched there.
_ROUND_FILTERS = ("_rarer = 0", "_rarer > 0")
_ROWS_PER_TASK = 65_536
_MAX_TASKS = 1_000_000

# A longer text would be replicated to too many tiles, so it is compared with all texts in its
# length band instead. It counts as several rows, which bounds the tile size in bytes.
_LONG_TEXT_LENGTH = 96

# Character frequencies are tracked per hash bucket to bound the size of the frequency table.
_NUM_BUCKETS = 4093


def best_match_join(
    left: DataFrame,
    right: DataFrame,
    left_text: str,
    right_text: str,
    min_score: int,
    tie_break: Sequence[str],
    keys: Sequence[str] = (),
    bar: str | None = None,
    tile_rows: int = TILE_ROWS,
    cascade_pairs: int = CASCADE_MIN_PAIRS,
) -> DataFrame:
    """Join each left row to its most similar right row and add their similarity `score`.

    The added columns are null if no right row reaches `min_score`. A right row may match many left
    rows. The number of pairs tested is logged. The last two arguments only affect performance.

    Args:
        left: the query rows to match.
        right: the candidates. Apart from `keys`, its column names must differ from those of `left`.
        left_text: the column of `left` to compare.
        right_text: the column of `right` to compare.
        min_score: the minimum score for a match, from 1 to 100.
        tie_break: columns of `right` used to break score ties, in ascending order.
        keys: join keys that must be equal on both sides.
        bar: a column of `left` with an additional per-row score threshold, ignored where null.
        tile_rows: the approximate maximum number of texts from each side in one tile.
        cascade_pairs: the minimum number of distinct text pairs for a multi-round search.
    """
    if not 0 < min_score <= 100:
        raise ValueError(f"min_score must be from 1 to 100, not {min_score}")

    row_threshold = greatest(lit(float(min_score)), col(bar) if bar else lit(None))
    queries = left.withColumns(
        {"_text": sorted_words(left_text), "_bar": row_threshold}
    )
    candidates = right.withColumns(
        {"_text": sorted_words(right_text), "_offer": struct(*right.columns)}
    )
    join_keys = ["_text", *keys]
    tie_break_cols = [f"_offer.{name}" for name in tie_break]
    combined = union_all(
        [queries.select(*join_keys, "_bar"), candidates.select(*join_keys, "_offer")]
    )
    combined = combined.withColumn("_is_left", isnull("_offer"))
    deduplicated = first_per_key(
        combined, [*join_keys, "_is_left"], ["_bar", *tie_break_cols]
    )
    texts, counts = materialize_and_measure(
        _with_signatures(deduplicated.filter("_text <> ''").dropna(subset=join_keys)),
        left=count_if("_is_left"),
        right=F.count("_offer"),
        rows=zeroifnull(F.sum("_rows")),
    )
    chars = texts.select(explode("_letters").alias("_letter"))
    ranks = _rank_by_frequency(*_collect_bucket_stats(chars, F.count("*")))
    prefixes = _apply_prefix_filter(texts, ranks, min_score)
    may_overflow = counts["rows"] > tile_rows
    if may_overflow:
        previous_texts, texts = texts, (prefixes := materialize(prefixes))
        discard(previous_texts)
    metrics = SearchMetrics(
        *(left.sparkSession.sparkContext.accumulator(0) for _ in SearchMetrics._fields)
    )

    def search(df: DataFrame, round_filter: str) -> DataFrame:
        probes = _build_probes(df).filter(f"NOT _is_left OR {round_filter}")
        result_schema = record(
            _text=TEXT, _offer=texts.schema["_offer"].dataType, score=DOUBLE
        )
        return (
            _assign_tiles(probes, keys, tile_rows, may_overflow)
            .sortWithinPartitions("_tile", *tie_break_cols)
            .mapInArrow(partial(best_in_tiles, metrics), result_schema)
            .select("_text", "_offer.*", "score")
        )

    def select_best_matches(*matches: DataFrame) -> DataFrame:
        return materialize(
            first_per_key(union_all(matches), join_keys, [desc("score"), *tie_break])
        )

    num_pairs = counts["left"] * counts["right"]
    first_round, *later_rounds = (
        _ROUND_FILTERS if num_pairs >= cascade_pairs else ("true",)
    )
    best = select_best_matches(search(prefixes, first_round))
    for round_filter in later_rounds:
        scored = prefixes.join(best.select(*join_keys, "score"), join_keys, "left")
        updated = scored.withColumn("_bar", greatest("_bar", "score"))
        previous_best = best
        best = select_best_matches(best, search(updated, round_filter))
        discard(previous_best)
    discard(texts)
    tested = metrics.tested.value
    scanned = metrics.scanned.value
    log.info(
        "tested %d of %d pairs of texts, after scanning %d", tested, num_pairs, scanned
    )

    match_cols = [name for name in (*right.columns, "score") if name not in keys]
    match_exprs = (
        when(expr("score >= _bar"), col(name)).alias(name) for name in match_cols
    )
    return skew_join(queries, best, join_keys, "left").select(
        *left.columns, *match_exprs
    )


def _with_signatures(texts: DataFrame) -> DataFrame:
    """Add `_letters`, which encodes each character as its code point and occurrence number."""
    last_occurrence = (
        "shiftleft(bigint(point), 32) + _size - size(array_remove(_points, point))"
    )
    occurrences = (
        f"point -> sequence(shiftleft(bigint(point), 32) + 1, {last_occurrence})"
    )
    return (
        texts.withColumn("_points", transform(split("_text", ""), F.ascii))
        .selectExpr(
            "*", "length(_text) AS _size", f"1 + _size div {_LONG_TEXT_LENGTH} AS _rows"
        )
        .withColumn(
            "_letters",
            expr(f"flatten(transform(array_distinct(_points), {occurrences}))"),
        )
        .drop("_points")
    )


def _hash_bucket(char: Column | str) -> Column:
    return pmod(F.hash(char), lit(_NUM_BUCKETS))


def _collect_bucket_stats(df: DataFrame, *aggregates: Column) -> list[list[int]]:
    """Compute each aggregate per `_letter` hash bucket. One row per bucket is collected."""
    stats_df = df.groupBy(_hash_bucket("_letter")).agg(*aggregates)
    stats_by_bucket = {bucket: values for bucket, *values in stats_df.collect()}
    rows = (
        stats_by_bucket.get(bucket, [0] * len(aggregates))
        for bucket in range(_NUM_BUCKETS)
    )
    return [list(column) for column in zip(*rows)]


def _rank_by_frequency(frequencies: list[int]) -> list[int]:
    """Return each bucket's rank, starting at 0 for the most frequent."""
    return np.argsort(np.argsort(np.negative(frequencies), kind="stable")).tolist()


def _apply_prefix_filter(
    texts: DataFrame, ranks: list[int], threshold: int
) -> DataFrame:
    """Keep only the `_letters` that could be the rarest character shared with a match.

    Length bands are encoded as negative values. `_slots` holds the index slots of all characters,
    rarest first.
    """

    def with_rank(char: Column) -> Column:
        rank = get(typed_literal(ranks, "array<int>"), _hash_bucket(char))
        return struct(rank.alias("rank"), char.alias("letter"))

    max_unmatched = f"int({200 - 2 * threshold:d}L * _size div {200 - threshold:d})"
    max_length = f"({200 - threshold:d}L * _size div {threshold:d})"
    bands = f"sequence(-floor(log2(greatest(_size, {_LONG_TEXT_LENGTH}))), -floor(log2({max_length})))"
    prefix = f"""concat(
        IF(_size <= {_LONG_TEXT_LENGTH}, slice(_letters.letter, 1, {max_unmatched} + 1), array()),
        IF({max_length} > {_LONG_TEXT_LENGTH}, {bands}, array())
    )"""
    slots = f"transform(_letters.rank, rank -> smallint(1 + rank % {NUM_SLOTS - 1}))"
    ranked = texts.withColumn(
        "_letters", sort_array(transform("_letters", with_rank), asc=False)
    )
    return ranked.withColumns({"_letters": expr(prefix), "_slots": expr(slots)})


def _build_probes(texts: DataFrame) -> DataFrame:
    """Explode to one row per text and `_letter`, pruning rows that cannot reach their threshold.

    `_rarer` counts the rarer characters, which must go unmatched for that probe. `_open` holds the
    slots of the remaining characters. Rows without a threshold are always kept.
    """
    return (
        texts.selectExpr("*", "posexplode_outer(_letters) AS (_place, _letter)")
        .withColumn("_rarer", expr("IF(_letter < 0, 0, _place)"))
        .withColumn(
            "_open", expr("IF(_letter < 0, _slots, slice(_slots, _place + 2, _size))")
        )
        .filter(
            "_bar IS NULL OR 200L * (_size - _rarer) / (2L * _size - _rarer) >= _bar"
        )
    )


def _assign_tiles(
    probes: DataFrame, keys: Sequence[str], tile_rows: int, may_overflow: bool
) -> DataFrame:
    """Assign tiles per character by salting each row and replicating it for the other side's salts.

    Tiles are spread over enough partitions to bound the work per task, as Spark would size them by
    bytes. Characters found on only one side are dropped, so a small set of queries shuffles only
    some of the candidates.
    """
    num_partitions = probes.sparkSession.sparkContext.defaultParallelism
    cell = lit(0)
    if may_overflow:
        key_counts = probes.groupBy("_letter", *keys).agg(
            expr("sum(_rows * int(_is_left)) AS seekers"), F.sum("_rows").alias("rows")
        )
        salt_count_exprs = (
            expr(f"ceil(max({side_rows}) / {tile_rows:d})")
            for side_rows in ("seekers", "rows - seekers")
        )
        *salt_counts, row_counts = _collect_bucket_stats(
            key_counts, *salt_count_exprs, F.sum("rows")
        )
        shuffle_rows = sum(
            count * max(factors) for count, *factors in zip(row_counts, *salt_counts)
        )
        num_partitions = min(
            max(num_partitions, shuffle_rows // _ROWS_PER_TASK), _MAX_TASKS
        )

        left_salts, right_salts = (
            get(typed_literal(side, "array<int>"), _hash_bucket("_letter"))
            for side in salt_counts
        )
        probes = probes.filter(least(left_salts, right_salts) > 0)
        salt = pmod(
            F.hash("_text"), when(col("_is_left"), left_salts).otherwise(right_salts)
        )
        other_salts = sequence(
            lit(0), when(col("_is_left"), right_salts).otherwise(left_salts) - 1
        )
        probes = probes.select(
            "*", salt.alias("_own"), explode(other_salts).alias("_other")
        )
        cell = expr("IF(_is_left, array(_own, _other), array(_other, _own))")
    tile = xxhash64("_letter", cell, *keys).alias("_tile")
    output_cols = "_is_left", "_text", "_offer", "_size", "_rarer", "_open", "_bar"
    return probes.select(tile, *output_cols).repartition(num_partitions, "_tile")
