"""Classify live flows as they arrive. Scoring runs before deduplication so that only narrow rows are shuffled."""

from pyspark.sql import DataFrame

from flowlens.functions.probabilities import REVIEW_THRESHOLD, needs_review
from flowlens.functions.text import BENIGN_LABEL, is_benign
from flowlens.models.classifier import Classifier
from flowlens.streaming.feeds import deduplicate_stream


def score_events(feed: DataFrame, classifier: Classifier) -> DataFrame:
    """Return deduplicated events with their sensor, predicted label and confidence."""
    scored = classifier.score(feed).select(
        "event_id", "sensor", "prediction_label", "confidence"
    )
    return deduplicate_stream(scored, "event_id")


def select_alerts(
    feed: DataFrame,
    classifier: Classifier,
    benign_label: str = BENIGN_LABEL,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Return deduplicated events flagged ``is_malicious`` or ``needs_review``, with capture time and IP addresses."""
    scored = classifier.score(feed).selectExpr(
        "event_id",
        "captured_at",
        "source_ip",
        "destination_ip",
        "prediction_label",
        "confidence",
        f"NOT {is_benign('prediction_label', benign_label)} AS is_malicious",
        f"{needs_review('confidence', threshold)} AS needs_review",
    )
    return deduplicate_stream(scored.filter("is_malicious OR needs_review"), "event_id")
