"""Predict a subgenre for every film using naive Bayes on overview, genres and decade.

The model is a table of counts, so it supports any vocabulary and label set. Films are hashed into
folds, and each film is predicted from the counts of the other folds. Its confidence is the accuracy
of predictions with a similar margin in those other folds, also computed without the film's fold.
A film's own label therefore leaks into neither its prediction nor its confidence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    pmod,
)

from nightreel.functions.dates import decade_label
from nightreel.functions.text import pipe_list, words
from nightreel.operators.joins import skew_join
from nightreel.sources.workspace import materialize

NUM_FOLDS = 5

# Pseudo-count, in films, that smooths each term's label distribution towards the class priors.
_SMOOTHING = 10
# Calibration bin edges for the log-odds margin between the top two labels.
_MARGIN_BOUNDS = (1, 3, 9)


def predict_subgenres(clean_films: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each film's `hand_label` (if any), `predicted_subgenre` and `confidence`.

    The last two are null only if no other fold has a labelled film. If a film has several labels,
    the first in code point order is used.
    """
    hand_labels = labels.groupBy(col("film_id").alias("id")).agg(
        F.min("subgenre").alias("hand_label")
    )
    # Every film gets the empty term, so the counts for that term are the label counts.
    metadata_terms = concat(
        pipe_list("genre_ids"), array(decade_label("release_date"), lit(""))
    )
    films = materialize(
        clean_films.join(hand_labels, "id", "left").select(
            "id",
            "hand_label",
            pmod(F.hash("id"), lit(NUM_FOLDS)).alias("fold"),
            array_union(words("overview"), metadata_terms).alias("terms"),
        )
    )
    predictions = materialize(_predict_out_of_fold(films))
    calibration = (
        predictions.filter("left_out <> fold")
        .groupBy("left_out", "clarity")
        .agg(expr("(count_if(label = hand_label) + 1) / (count(*) + 2) AS confidence"))
    )
    calibrated = skew_join(
        predictions.filter("left_out = fold"),
        calibration,
        ["left_out", "clarity"],
        "left",
    )
    return films.select("id", "hand_label").join(
        calibrated.selectExpr(
            "id",
            "label AS predicted_subgenre",
            "coalesce(confidence, 0.5D) AS confidence",
        ),
        "id",
        "left",
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return the film count, recall and mean confidence per hand label and overall (null label)."""
    return (
        predictions.filter("hand_label IS NOT NULL")
        .selectExpr("*", "int(predicted_subgenre <=> hand_label) AS is_right")
        .rollup("hand_label")
        .agg(
            count("*").alias("films"),
            avg("is_right").alias("share_right"),
            avg("confidence").alias("avg_confidence"),
        )
    )


def _predict_out_of_fold(films: DataFrame) -> DataFrame:
    """Predict each film's `label` with its own fold held out.

    For calibration, labelled films are also predicted with each other fold held out as well.
    """
    terms = films.selectExpr("id", "hand_label", "fold", "explode(terms) AS term")
    fold_counts = array(*(count_if(col("fold") == fold) for fold in range(NUM_FOLDS)))
    labelled = terms.filter("hand_label IS NOT NULL").withColumnRenamed(
        "hand_label", "label"
    )
    term_label_counts = labelled.groupBy("term", "label").agg(fold_counts.alias("both"))
    term_counts = labelled.groupBy("term").agg(fold_counts.alias("with_term"))
    counts = materialize(skew_join(term_label_counts, term_counts, ["term"], "inner"))
    label_counts = counts.filter("term = ''").selectExpr(
        "label", "both AS with_label", "with_term AS films"
    )

    def sum_training_folds(name: str) -> str:
        return " + ".join(
            f"IF({n} IN (fold, left_out), 0, {name}[{n}])" for n in range(NUM_FOLDS)
        )

    # Unseen term-label pairs contribute 0, and the constant shared by all labels is omitted.
    log_score = f"IF(term = '', ln(prior), ln(1 + ({sum_training_folds('both')}) / ({_SMOOTHING} * prior)))"
    held_out_folds = (
        f"explode(IF(hand_label IS NULL, array(fold), sequence(0, {NUM_FOLDS - 1})))"
    )
    group_columns = ["id", "hand_label", "fold", "left_out"]
    margin_bin = " + ".join(
        f"int(coalesce(lead > {bound}, true))" for bound in _MARGIN_BOUNDS
    )
    return (
        skew_join(
            terms,
            skew_join(counts, label_counts, ["label"], "inner"),
            ["term"],
            "inner",
        )
        .withColumn("left_out", expr(held_out_folds))
        .withColumn(
            "prior",
            expr(
                f"try_divide({sum_training_folds('with_label')}, {sum_training_folds('films')})"
            ),
        )
        .filter("prior > 0")
        .groupBy(*group_columns, "label")
        .agg(expr(f"-sum(CAST({log_score} AS DECIMAL(18, 9))) AS cost"))
        .groupBy(group_columns)
        .agg(expr("sort_array(collect_list((cost, label))) AS ranking"))
        .selectExpr(
            *group_columns,
            "ranking[0].label AS label",
            "get(ranking, 1).cost - ranking[0].cost AS lead",
        )
        .withColumn("clarity", expr(margin_bin))
    )
