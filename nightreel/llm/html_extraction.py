"""Extract the main text of web pages by majority vote among pages from the same host.

Each page is parsed once into text blocks and scored containers. It votes for the generalised
tag-and-class path to its best container, and against paths that lie before or after that container.
It also votes on whether its ambiguous sections are boilerplate. Its text is then re-extracted from
all containers on the host's winning path, excluding host-level boilerplate. This finds a short
article even next to a long sidebar or comment thread, regardless of class names.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    when,
)

from nightreel.llm import tasks
from nightreel.llm.kernels.page_layout import (
    Container,
    BoilerplateCandidate,
    Layout,
    read_layout,
)
from nightreel.llm.storage import stored
from nightreel.operators.conform import union_all
from nightreel.operators.joins import skew_join
from nightreel.sources.workspace import discard

MIN_VOTES = 2

_BOILERPLATE_RATIO = 0.8
_BLOCKS_PER_BATCH = 1 << 16
_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_LAYOUT_SCHEMA = (
    "page_id long, url string, choice int, blocks array<string>, containers array<struct<"
    "path: long, label: string, spans: array<array<int>>, is_marked: boolean, is_eligible: boolean"
    ">>, doubts array<struct<path: long, first: int, end: int, is_furniture: boolean>>"
)


def extract_main_text(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Extract each row's article from `html`; return `page_id`, `url`, `text`, `n_chars`, `path`.

    The text is the article's blocks in page order, joined by blank lines, with character references
    decoded and whitespace collapsed to single spaces. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are removed. `path` labels the container.

    A page with no host, or none of its host's winning paths, falls back to its own best container
    unless that is host-level boilerplate. Null html is treated as empty, and a page without an
    article returns empty text. Null ids pass through, and each duplicate row votes and is returned.
    Pages are never truncated, other columns are ignored, and empty input produces empty output.
    """
    layouts = parse_page_layouts(pages)
    layouts_with_host = layouts.filter("host IS NOT NULL")
    ranked_paths = stored(
        _rank_page_paths(
            layouts_with_host, vote_on_host_paths(layouts_with_host, min_votes)
        )
    )
    # Include only pages with an override, so the join rarely needs to shuffle the texts.
    overrides = stored(
        union_all(
            [
                _find_container_overrides(ranked_paths),
                _find_boilerplate_overrides(layouts_with_host),
            ]
        )
        .groupBy("row_id")
        .agg(F.max("place").alias("place"), collect_list("doubt").alias("overruled"))
    )
    discard(ranked_paths)
    resolved = skew_join(layouts, overrides, ["row_id"], "left").select(
        "page_id",
        "url",
        coalesce("place", "choice").alias("place"),
        "overruled",
        *Layout._fields,
    )
    schema = "page_id long, url string, text string, n_chars long, path string"
    return tasks.map_partitions(resolved, _extract_text_batches, schema)


def parse_page_layouts(pages: DataFrame) -> DataFrame:
    """Parse pages into a stored table with `host`, `blocks`, `containers`, `choice` and `doubts`.

    `choice` is the index of the page's best container and `doubts` lists its boilerplate
    candidates. `row_id` is added as a surrogate key, since page ids may be null or duplicated.
    """

    def parse_batch(batch: pa.RecordBatch) -> tasks.Columns:
        parsed = list(map(read_layout, batch["text"].to_pylist()))
        choices = [layout.choice for layout in parsed]
        return batch["page_id"], batch["url"], choices, *map(list, zip(*parsed))

    sanitised = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        tasks.sanitise_text("html"),
    )
    host = nullif(regexp_extract(lower("url"), _HOST, 1), lit(""))
    layouts = tasks.map_texts(sanitised, parse_batch, _LAYOUT_SCHEMA)
    return stored(
        layouts.withColumns({"host": host, "row_id": monotonically_increasing_id()})
    )


def vote_on_host_paths(layouts: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each `host` and `path` that `wins`, or is boilerplate despite receiving a vote.

    A path wins if a majority of the pages containing it vote for it, so each of a host's templates
    has its own winner. It needs `min_votes` unless the pages mark it as content. A path is
    boilerplate if it lies before or after the chosen container on nearly all pages containing it.
    Pages without a chosen container do not vote.
    """
    containers = layouts.filter("host IS NOT NULL AND choice = 0").selectExpr(
        "host", "containers[0] AS own", "inline(containers)"
    )
    is_outside_content = "element_at(spans, -1)[1] <= own.spans[0][0] OR element_at(own.spans, -1)[1] <= spans[0][0]"
    path_stats = containers.groupBy("host", "path").agg(
        count("*").alias("pages"),
        expr("count_if(path = own.path) AS votes"),
        expr("bool_or(path = own.path AND is_marked) AS is_marked"),
        expr(f"count_if({is_outside_content}) AS beside"),
    )
    required_votes = f"IF(is_marked, 1, {min_votes:d})"
    is_winner = f"votes >= {required_votes} AND 2 * votes > pages"
    is_boilerplate = f"votes > 0 AND beside >= {required_votes} AND beside >= {_BOILERPLATE_RATIO} * pages"
    return path_stats.filter(f"{is_winner} OR {is_boilerplate}").selectExpr(
        "host", "path", f"{is_winner} AS wins"
    )


def _rank_page_paths(layouts: DataFrame, host_paths: DataFrame) -> DataFrame:
    """Return each page's winning paths, plus its chosen path if that is boilerplate.

    The `best` column holds the page's highest-ranked winning path.
    """
    candidates = layouts.selectExpr(
        "row_id", "host", "choice", "posexplode(containers.path) AS (place, path)"
    )
    best = F.min(when(col("wins"), struct("place", "path")))
    return (
        skew_join(candidates, host_paths, ["host", "path"], "inner")
        .filter("wins OR place = choice")
        .withColumn("best", best.over(Window.partitionBy("row_id")))
    )


def _find_container_overrides(ranked_paths: DataFrame) -> DataFrame:
    """Return `row_id` and the new container index `place` for pages whose choice is overridden.

    A page uses its best winning path unless another of its winners beats it in a pairwise vote
    among pages containing both. In that case it uses the one with the largest margin. If the page
    has no winning path, `place` is -1.
    """
    pair_keys = ["host", "one", "other"]
    path_pairs = ranked_paths.filter("wins AND path <> best.path").selectExpr(
        "*",
        "least(path, best.path) AS one",
        "greatest(path, best.path) AS other",
        "IF(best.path < path, 1, -1) AS side",
    )
    margins = (
        path_pairs.filter("best.place = choice")
        .groupBy(pair_keys)
        .agg(F.sum("side").alias("lead"))
    )
    alternatives = skew_join(path_pairs, margins, pair_keys, "inner").selectExpr(
        "row_id", "choice", "place", "lead * side AS deficit"
    )
    defaults = ranked_paths.selectExpr(
        "row_id", "choice", "coalesce(best.place, -1)", "0"
    )
    return (
        alternatives.union(defaults)
        .groupBy("row_id", "choice")
        .agg(expr("min((deficit, place)).place AS place"))
        .filter("place <> choice")
        .drop("choice")
    )


def _find_boilerplate_overrides(layouts: DataFrame) -> DataFrame:
    """Return `row_id` and index `doubt` of each boilerplate candidate the host vote overrides."""
    votes = layouts.selectExpr(
        "row_id", "host", "posexplode(doubts) AS (doubt, own)"
    ).selectExpr(
        "row_id", "host", "doubt", "own.path", "IF(own.is_furniture, 1, -1) AS side"
    )
    margins = votes.groupBy("host", "path").agg(
        F.sum("side").alias("lead"), expr("min(side) < max(side) AS is_disputed")
    )
    conflicting_votes = skew_join(
        votes, margins.filter("is_disputed"), ["host", "path"], "inner"
    )
    return conflicting_votes.filter("lead * side < 0").select("row_id", "doubt")


def _extract_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    return map(_extract_texts, tasks.rebatch(batches, _BLOCKS_PER_BATCH, by="blocks"))


def _extract_texts(pages: pa.RecordBatch) -> tasks.Columns:
    texts, labels = [], []
    for page in (row.as_py() for row in pages.to_struct_array()):
        containers = [Container(**fields) for fields in page["containers"]]
        index = page["place"]
        layout = Layout(
            page["blocks"],
            containers,
            [BoilerplateCandidate(**fields) for fields in page["doubts"]],
        )
        texts.append(layout.text(index, set(page["overruled"] or ())))
        labels.append(containers[index].label if index >= 0 else None)
    return pages["page_id"], pages["url"], texts, list(map(len, texts)), labels
