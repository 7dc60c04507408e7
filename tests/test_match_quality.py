"""Tests for the threshold audit's correct, incorrect and false-positive counts on synthetic titles."""

from nightreel.queries.linkage import imdb_match_threshold_audit
from nightreel.rules import Rules
from tests.support import imdb_rating, make_imdb_title, write_inputs

# IMDb ID -> (title in the basics table, title in the ratings table).
TITLE_PAIRS = {
    "tt1": ("Cold Kiln", "Kiln Cold"),
    "tt2": ("Cold Kiln", "Cold Kiln"),
    "tt3": ("Grey Moor", "Grey Moors"),
    "tt4": ("Night Ferry", "La Travesía"),
    "tt5": ("Hollow Lane", None),
    "tt6": ("Salt Cellar", "\\N"),
    "tt7": (None, "Nameless"),
}


def test_audit_counts_accepted_matches_per_threshold(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        imdb_title_basics=[
            *(
                make_imdb_title(tconst, title)
                for tconst, (title, _) in TITLE_PAIRS.items()
            ),
            make_imdb_title("tt8", "Cold Kiln"),
        ],
        imdb_title_ratings=[
            *(
                imdb_rating(tconst, rating_title)
                for tconst, (_, rating_title) in TITLE_PAIRS.items()
            ),
            imdb_rating("tt9", "Hollow Plains"),
        ],
    )
    audit_df = imdb_match_threshold_audit(
        spark, folder, Rules(match_score=95, review_score=70)
    )
    metrics = {threshold: values for threshold, *values in audit_df.collect()}

    assert sorted(metrics) == list(range(70, 101))
    # tt2 shares tt1's title and is wrongly matched to its rating. Grey Moor scores 94.7, and the
    # negative control Hollow Lane scores 75.
    assert metrics[70] == metrics[75] == [4, 2, 1, 2, 1, 2 / 3, 1 / 2, 1 / 2, False]
    assert metrics[76] == metrics[94] == [4, 2, 1, 2, 0, 2 / 3, 1 / 2, 0, False]
    assert metrics[95] == [4, 1, 1, 2, 0, 1 / 2, 1 / 4, 0, True]
