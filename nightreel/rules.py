"""Study configuration: target genre and thresholds."""

from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Rules:
    """Configurable study parameters. The defaults target horror films.

    Attributes:
        target_genre: TMDB code of the genre to analyse.
        excluded_genre: TMDB code of the tag excluded from genre analyses (TV Movie).
        released_status: status required for inclusion in `films_clean`.
        min_votes: minimum TMDB vote count for inclusion in `films_clean`.
        money_floor: amount that budget and revenue must both exceed; lower values are placeholders.
        budget_tiers: pairs of tier name and exclusive upper budget bound.
        top_tier: tier for budgets at or above the last bound.
        unicorn_roi: ROI (in percent) above which films are excluded from adjusted metrics.
        winner_roi: ROI (in percent) above which films are classified as winners.
        reception_votes: IMDb vote count a film must exceed for inclusion in reception analyses.
        match_score: minimum title similarity (0 to 100) to accept a fuzzy match.
        review_score: minimum title similarity to suggest a match for manual review.
        merge_undated: whether undated RT listings with the same title count as duplicates. If false,
            the slug must also match, which avoids merging distinct films titled e.g. "Dracula".
        date_formats: fallback formats for RT dates, such as `d/M/yyyy`, tried in order when a
            date matches none of the scraped dataset's standard formats.
    """

    target_genre: str = "27"
    excluded_genre: str = "10770"
    released_status: str = "Released"
    min_votes: int = 10
    money_floor: int = 10_000
    budget_tiers: tuple[tuple[str, int], ...] = (
        ("micro", 1_000_000),
        ("low", 10_000_000),
        ("mid", 50_000_000),
    )
    top_tier: str = "wide"
    unicorn_roi: int = 10_000
    winner_roi: int = 1_000
    reception_votes: int = 25
    match_score: int = 80
    review_score: int = 75
    merge_undated: bool = True
    date_formats: tuple[str, ...] = ()

    @property
    def tier_names(self) -> list[str]:
        """All tier names in ascending budget order."""
        return [name for name, _ in self.budget_tiers] + [self.top_tier]

    @property
    def suggestion_score(self) -> int:
        """Minimum title similarity for a match to be accepted or suggested for review."""
        return min(self.review_score, self.match_score)

    @property
    def cleaning(self) -> dict[str, str]:
        """The rules that the stored tables depend on, serialised as strings."""
        analysis_only_fields = ("unicorn_roi", "winner_roi")
        return {
            name: str(value)
            for name, value in asdict(self).items()
            if name not in analysis_only_fields
        }


DEFAULT_RULES = Rules()
