"""Column expressions for review times and media elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image file endings that count as an attached image (case-sensitive).
COUNTED_IMAGE_ENDINGS = (".gif", ".png", ".jpg", ".jpeg")
# Tags that count as video.
VIDEO_TAGS = ("video", "iframe")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_time(epoch_seconds) -> Column:
    """Epoch seconds as ``struct(timestamp, date, label)``: the instant, its
    UTC calendar date and that date as ``yyyy-MM-dd``."""
    ts = F.timestamp_seconds(_col(epoch_seconds))
    day = F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
    return F.struct(ts.alias("timestamp"), day.alias("date"),
                    F.date_format(day, "yyyy-MM-dd").alias("label"))


def classify_media(tag, src) -> Column:
    """``struct(type, counted)`` of a media element: ``video`` for video and
    iframe, ``image`` for img (else NULL); ``counted`` is true for every video
    and for images whose ``src`` ends in a counted file ending."""
    t = F.lower(_col(tag))
    s = F.coalesce(_col(src), F.lit(""))
    is_video = t.isin(*VIDEO_TAGS)
    counted_image = F.lit(False)
    for ending in COUNTED_IMAGE_ENDINGS:
        counted_image = counted_image | s.endswith(ending)
    kind = F.when(is_video, F.lit("video")).when(t == "img", F.lit("image"))
    counted = F.when(is_video, F.lit(True)).when(t == "img", counted_image).otherwise(F.lit(False))
    return F.struct(kind.alias("type"), counted.alias("counted"))
