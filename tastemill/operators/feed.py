"""Filtering, deduplication and conflict resolution for the live feed of rating changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tastemill.operators.ratings import RATING_KEY, WHOLE_STAR_SCALE


def deduplicate_rate_events(feed: DataFrame) -> DataFrame:
    """Return the valid rate events, deduplicated by `event_id`.

    On a stream this keeps every event id in state, because a redelivery may arrive arbitrarily late.
    """
    return feed.filter(_is_valid_rate_event()).dropDuplicates(["event_id"])


def get_rating_changes(feed: DataFrame) -> DataFrame:
    """Return signed-in users' valid rate events and retractions; a retraction has a null `rating`."""
    is_change = col("user_id").isNotNull() & (
        _is_valid_rate_event() | (col("kind") == "retract")
    )
    rating = when(_is_valid_rate_event(), col("rating")).alias("rating")
    return feed.filter(is_change).select(*RATING_KEY, rating, "rated_at", "event_id")


def change_precedence() -> Column:
    """Return the last-write-wins sort key for changes to a rating: `rated_at`, then `event_id`.

    Nulls sort first, so a change without a timestamp is oldest and a stored rating loses ties to events.
    """
    return struct("rated_at", "event_id")


def _is_valid_rate_event() -> Column:
    return (col("kind") == "rate") & WHOLE_STAR_SCALE.admits()
