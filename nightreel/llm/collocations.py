"""Find the top bigram and trigram collocations per language with best-first branch and bound.

A phrase that occurs `a` times can be split into two parts that occur `l` and `r` times. Its score
is the minimum of floor(10^6 a^2 / (l r)) over all splits. The search extends prefixes, using their
counts to bound the score of any extension:

- Words below the minimum count are pruned. Any other word can reach the maximum score, so all of
  them are expanded first, in a single pass.
- A trigram that starts with the bigram "x y" is no more frequent than that bigram or its own
  suffix, so its first split scores at most 10^6 f(x y) / f(x).

Bigrams form the search frontier. Each iteration sets a score threshold per language and expands, in
a single pass, the bigrams whose upper bound meets it. This resolves every phrase scoring at or
above the threshold. A language is complete once enough of these pass filtering, since no remaining
bound can even tie with them.

The phrases to expand are broadcast as size-limited Bloom filters. A false positive only counts an
unneeded phrase, and phrases are grouped by their text, so all counts are exact.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    substring_index,
    xxhash64,
)

from nightreel.llm import tasks
from nightreel.llm.kernels.phrases import WordRuns, bloom_filter_bits, may_hold
from nightreel.llm.storage import lean_execution
from nightreel.operators.conform import union_all
from nightreel.operators.joins import skew_join
from nightreel.sources.workspace import discard, materialize, materialize_and_measure

log = logging.getLogger(__name__)

MAX_SCORE = 1_000_000
UNKNOWN_LANGUAGE = "und"

_KEYS_PER_SLOT = 4
_DEPTH_GROWTH_FACTOR = 4
_SCORED_COLUMNS = ["lang", "phrase", "a", "l", "r", "score"]


@dataclass(frozen=True)
class PhraseSearchConfig:
    """Collocation search settings. The last two affect only the execution plan.

    Attributes:
        top: number of phrases to return per language.
        min_count: minimum number of occurrences for a candidate.
        nested_percent: a bigram is dropped if it is contained in a longer candidate that accounts
            for at least this percentage of its occurrences.
        filter_bytes: maximum size of a broadcast Bloom filter.
        ranked_rows: approximate limit on the number of phrases sorted by one task.
    """

    top: int = 2000
    min_count: int = 10
    nested_percent: int = 50
    filter_bytes: int = 32 << 20
    ranked_rows: int = 1_000_000


def top_collocations(
    docs: DataFrame, config: PhraseSearchConfig = PhraseSearchConfig()
) -> DataFrame:
    """Return the top phrases per `lang`, with `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    ASCII letters are lowercased. Phrases do not cross any of `.,;:!?` or a line break, words are
    delimited by spaces and tabs, and overlapping occurrences are all counted. `n` is the language's
    total word count. If splits tie for the lowest score, the first is used. Ranking ties are broken
    by `a` descending, then by the phrase's bytes.

    Null text is treated as empty and a null language as `und`. Duplicate rows are each counted, and
    ids are not read. A language with too few candidates returns fewer rows, or none. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    if config.top < 1 or config.min_count < 1:
        raise ValueError("top and min_count must be at least 1")
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(make_valid_utf8(language).alias("lang"), tasks.sanitise_text())
    with lean_execution(docs.sparkSession):
        return _CollocationSearch(texts, config).best_phrases()


def split_score(joint: str, left: str, right: str) -> Column:
    """Score one split from its count columns, using decimals exact for counts up to 10^15."""
    joint, left, right = (
        f"CAST({name} AS decimal(19, 0))" for name in (joint, left, right)
    )
    return expr(f"({MAX_SCORE} * {joint} * {joint}) div ({left} * {right})")


class _CollocationSearch:
    """Runs one search and tracks its intermediate tables and broadcast filters for cleanup."""

    def __init__(self, texts: DataFrame, config: PhraseSearchConfig):
        self._texts, self._search = texts, config
        self._tables: list[DataFrame] = []
        self._filters: list[Broadcast] = []

    def best_phrases(self) -> DataFrame:
        words, word_count = self._stored(self._counted(_count_unigrams))
        bigrams, bigram_count = self._stored(self._scored_pairs(words, word_count))
        ranked = self._ranked(*self._settle(bigrams, bigram_count))
        word_totals = words.filter("phrase = ''").selectExpr("lang", "a AS n")
        columns = (
            "lang",
            col("rank").cast("long"),
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        )
        result = materialize(
            skew_join(ranked, word_totals, ["lang"], "inner").select(*columns)
        )
        for table in self._tables:
            discard(table)
        for bloom_filter in self._filters:
            bloom_filter.destroy()
        return result

    def _scored_pairs(self, words: DataFrame, word_count: int) -> DataFrame:
        """Score candidate bigrams and add an upper `bound` on the score of their extensions."""
        word_filter = self._filter(words.filter("phrase <> ''"), word_count, words=1)

        def count_bigrams(runs: WordRuns) -> Iterator[tasks.Columns]:
            is_frequent = may_hold(word_filter.value, runs.keys(1))
            yield runs.counts(runs.goes_on & is_frequent & np.roll(is_frequent, -1), 2)

        bigrams = self._counted(count_bigrams)
        bigrams = _join_subphrase(
            _join_subphrase(bigrams, 1, words, l="a"), -1, words, r="a"
        )
        return bigrams.withColumns(
            {"score": split_score("a", "l", "r"), "bound": split_score("a", "l", "a")}
        )

    def _settle(self, bigrams: DataFrame, bigram_count: int) -> tuple[DataFrame, int]:
        """Lower each language's threshold until enough phrases qualify; return them and a count."""
        bigram_filter = self._filter(bigrams, bigram_count, words=2)
        score_counts, _ = self._stored(_cumulative_score_counts(bigrams))
        pending = (
            score_counts.select("lang").distinct().withColumn("bar", lit(MAX_SCORE + 1))
        )
        trigrams = []
        results = []
        result_count = 0
        depth = self._search.top
        while True:
            depth *= _DEPTH_GROWTH_FACTOR
            thresholds, lang_count = self._stored(
                _lower_thresholds(pending, score_counts, depth)
            )
            if results and not lang_count:
                return union_all(results), result_count
            prefixes, prefix_count = self._stored(
                _filter_between_thresholds(bigrams, "bound", thresholds)
            )
            candidates = _filter_between_thresholds(bigrams, "score", thresholds)
            log.info(
                "expanding %d of %d pairs in %d languages",
                prefix_count,
                bigram_count,
                lang_count,
            )

            extensions = self._grown(
                prefixes, candidates, prefix_count + lang_count * depth, bigram_filter
            )
            trigrams.append(_score_trigrams(extensions, prefixes, bigrams))
            new_bigrams = _filter_nested_phrases(
                candidates, extensions, self._search.nested_percent
            )
            new_trigrams = _filter_between_thresholds(
                union_all(trigrams), "score", thresholds
            )
            accepted, count = self._stored(
                new_bigrams.select(_SCORED_COLUMNS).union(
                    new_trigrams.select(_SCORED_COLUMNS)
                )
            )
            results.append(accepted)
            result_count += count

            counts_by_lang = union_all(results).groupBy("lang").count()
            completed = counts_by_lang.filter(col("count") >= self._search.top)
            pending = (
                thresholds.filter("bar > 0")
                .join(completed, "lang", "left_anti")
                .select("lang", "bar")
            )

    def _grown(
        self,
        prefixes: DataFrame,
        candidates: DataFrame,
        expected_keys: int,
        bigram_filter: Broadcast,
    ) -> DataFrame:
        """Count the trigrams that start with one of `prefixes` or contain one of `candidates`."""
        prefix_filter = self._filter(
            prefixes.unionByName(candidates), expected_keys, words=2
        )
        suffix_filter = self._filter(candidates, expected_keys, words=2)

        def count_trigrams(runs: WordRuns) -> Iterator[tasks.Columns]:
            keys = runs.keys(2)
            is_bigram = runs.goes_on & may_hold(bigram_filter.value, keys)
            is_start = is_bigram & np.roll(is_bigram, -1)
            starts = np.flatnonzero(is_start)
            is_start[starts] = may_hold(prefix_filter.value, keys[starts])
            is_start[starts] |= may_hold(suffix_filter.value, keys[starts + 1])
            yield runs.counts(is_start, 3)

        return self._stored(self._counted(count_trigrams))[0]

    def _counted(
        self, count_phrases: Callable[[WordRuns], Iterator[tasks.Columns]]
    ) -> DataFrame:
        """Count phrases in one scan of the texts, pre-aggregating each batch before the shuffle."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            for batch in tasks.rebatch(batches):
                yield from count_phrases(WordRuns(batch))

        partial_counts = tasks.map_partitions(
            self._texts, count_partition, "lang string, phrase string, a long"
        )
        totals = partial_counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
        return totals.filter(f"a >= {self._search.min_count:d} OR phrase = ''")

    def _filter(self, phrases: DataFrame, expected_keys: int, words: int) -> Broadcast:
        """Broadcast a Bloom filter of `words`-word phrases, collecting at most one row per slot."""
        max_slots = max(self._search.filter_bytes // 8, 1)
        num_slots = min(tasks.num_partitions(expected_keys, _KEYS_PER_SLOT), max_slots)

        def hash_batch(batch: pa.RecordBatch) -> tasks.Columns:
            slot, bits = bloom_filter_bits(
                WordRuns(batch).keys(words)[::words], num_slots
            )
            return slot, bits.view(np.int64)

        phrase_texts = phrases.selectExpr("lang", "phrase AS text")
        slot_bits = tasks.map_texts(phrase_texts, hash_batch, "slot long, bits long")
        occupied = slot_bits.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        slots = np.zeros(num_slots, np.uint64)
        slots[occupied["slot"].to_numpy()] = occupied["bits"].to_numpy().view(np.uint64)
        self._filters.append(phrases.sparkSession.sparkContext.broadcast(slots))
        return self._filters[-1]

    def _ranked(self, phrases: DataFrame, count: int) -> DataFrame:
        """Rank the top phrases per language, pruning in hash buckets as many can tie at a cutoff."""
        top = self._search.top
        order = [desc("score"), desc("a"), "phrase"]
        while True:
            num_buckets = tasks.num_partitions(
                count, max(self._search.ranked_rows, 2 * top)
            )
            bucket = pmod(xxhash64("phrase"), lit(num_buckets))
            rank = row_number().over(Window.partitionBy("lang", bucket).orderBy(*order))
            phrases = phrases.withColumn("rank", rank).filter(col("rank") <= top)
            if num_buckets == 1:
                return phrases
            count = num_buckets * top

    def _stored(self, df: DataFrame) -> tuple[DataFrame, int]:
        df, metrics = materialize_and_measure(df, rows=F.count("*"))
        self._tables.append(df)
        return df, metrics["rows"]


def _count_unigrams(runs: WordRuns) -> Iterator[tasks.Columns]:
    all_positions = np.ones(len(runs.goes_on), bool)
    return (runs.counts(all_positions, words) for words in (0, 1))


def _join_subphrase(
    phrases: DataFrame, words: int, subphrases: DataFrame, **aliases: str
) -> DataFrame:
    """Join `subphrases` columns on each phrase's first `words` words, or last if negative."""
    aliased_columns = (col(column).alias(name) for name, column in aliases.items())
    lookup = subphrases.select("lang", col("phrase").alias("part"), *aliased_columns)
    keyed = phrases.withColumn("part", substring_index("phrase", " ", words))
    return skew_join(keyed, lookup, ["lang", "part"], "inner").drop("part")


def _score_trigrams(
    trigrams: DataFrame, prefixes: DataFrame, bigrams: DataFrame
) -> DataFrame:
    """Score each trigram that starts with one of `prefixes` by its lower-scoring split."""
    trigrams = _join_subphrase(trigrams, 2, prefixes, l1="l", l2="a")
    trigrams = _join_subphrase(trigrams, -2, bigrams, r1="a", r2="r")
    splits = [
        struct(
            split_score("a", f"l{words}", f"r{words}").alias("score"),
            lit(words).alias("words"),
            col(f"l{words}").alias("l"),
            col(f"r{words}").alias("r"),
        )
        for words in (1, 2)
    ]
    return trigrams.withColumn("cut", least(*splits)).select(
        "lang", "phrase", "a", "cut.*"
    )


def _filter_nested_phrases(
    bigrams: DataFrame, trigrams: DataFrame, percent: int
) -> DataFrame:
    nested_bigram = explode(
        array(*(substring_index("phrase", " ", words) for words in (2, -2)))
    )
    grouped = trigrams.select("lang", nested_bigram.alias("phrase"), "a").groupBy(
        "lang", "phrase"
    )
    max_trigram_counts = grouped.agg(F.max("a").alias("longer"))
    joined = skew_join(bigrams, max_trigram_counts, ["lang", "phrase"], "left")
    return joined.filter(f"longer IS NULL OR 100 * longer < {percent:d} * a")


def _cumulative_score_counts(bigrams: DataFrame) -> DataFrame:
    """Count the bigrams at or above each score. Returns at most 10^6 + 1 rows per language."""
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("score"))
    )
    return (
        bigrams.groupBy("lang", "score")
        .count()
        .select("lang", "score", running_total.alias("reaching"))
    )


def _lower_thresholds(
    thresholds: DataFrame, score_counts: DataFrame, depth: int
) -> DataFrame:
    """Move `bar` to `old_bar` and set it to the language's `depth`-th best bigram score, or 0."""
    eligible_scores = score_counts.filter(col("reaching") >= depth).groupBy("lang")
    previous = thresholds.withColumnRenamed("bar", "old_bar")
    return previous.join(
        eligible_scores.agg(F.max("score").alias("bar")), "lang", "left"
    ).fillna(0, ["bar"])


def _filter_between_thresholds(
    phrases: DataFrame, column: str, thresholds: DataFrame
) -> DataFrame:
    joined = skew_join(phrases, thresholds, ["lang"], "inner")
    return joined.filter(f"bar <= {column} AND {column} < old_bar").drop(
        "bar", "old_bar"
    )
