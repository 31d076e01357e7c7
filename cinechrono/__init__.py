"""cinechrono: leakage-safe, chronological rating features on Spark.

The library turns time-stamped ratings, free-text tags, a movie catalogue and a
tag-relevance genome into training tables whose every feature only looks at the
past: per-user running averages by tag word and genre, per-movie running means,
the previous viewer's profile and a high-rating label.  It also answers rating
history questions (gaps between events, activity spans, yearly figures), keeps
some of them current from streams, and evaluates models with ``pyspark.ml``.

Every job is a lazy DataFrame transformation; nothing is collected except small
catalogues whose size is checked first (vocabulary, genres, lemma and stop-word
lists).
"""

from cinechrono.config import FeatureConfig

__all__ = ["FeatureConfig"]
__version__ = "0.1.0"
