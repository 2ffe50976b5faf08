"""The wildlife-sighting app's tables and how the analyses read them.

``user_actions`` is the activity log: one unit per delivered action, actor
``user_id``, time ``acted_at``. ``bookings`` is the payment log: each row is
worth its ``amount``, payer ``user_id``, time ``booked_at``. Dimension tables
(``app_users``, ``safe_places``) supply segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import Grain
from ..functions.text import clean_category, clean_upper
from ..sources.tables import read_table
from ..spec import EventSpec

ACTIONS = EventSpec(user="user_id", time="acted_at", grain=Grain("m"))
BOOKINGS = EventSpec(user="user_id", time="booked_at", amount="amount", grain=Grain("m"))


def actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_actions")


def bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bookings")


def app_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_users")


def safe_places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "safe_places")


def with_clean_action(df: DataFrame, name: str = "action") -> DataFrame:
    """Replace the raw action by its cleaned form, dropping rows without one."""
    return df.where(F.col("action").isNotNull()).withColumn(name, clean_category(F.col("action")))


def confirms(spark: SparkSession, folder: str) -> DataFrame:
    """Actions whose cleaned action is ``confirm``."""
    a = actions(spark, folder)
    return a.where(clean_category(F.col("action")) == "confirm")


def user_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, platform): platform trimmed and lower case."""
    return app_users(spark, folder).select("user_id", clean_category(F.col("platform")).alias("platform"))


def user_countries(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, country): country trimmed and upper case."""
    return app_users(spark, folder).select("user_id", clean_upper(F.col("country")).alias("country"))


def place_regions(spark: SparkSession, folder: str) -> DataFrame:
    return safe_places(spark, folder).select("place_id", "region")


def with_clean_channel(df: DataFrame) -> DataFrame:
    """Bookings with ``channel`` trimmed and lower case (``' web'`` and ``'App'`` join ``web`` and ``app``)."""
    return df.withColumn("channel", clean_category(F.col("channel")))
