"""Clean, link and analyse the TMDB, IMDb and Rotten Tomatoes film catalogues with Spark."""

from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.session import build_session
from nightreel.study import Study

__all__ = ["DEFAULT_RULES", "Rules", "Study", "build_session"]
