"""Demographic labels for segmenting buyers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from retailflow.functions.columns import ColumnOrName, column
from retailflow.functions.times import as_date, age_in_years


def age_group(birthday: ColumnOrName, as_of_date: date) -> Column:
    """Return ``20-`` for ages under 20 and ``30+`` for over 30; null for 20 to 30 or without a valid birthday."""
    age = age_in_years(as_date(birthday), lit(as_of_date.isoformat()).cast("date"))
    return when(age < 20, "20-").when(age > 30, "30+")


def gender_name(gender: ColumnOrName) -> Column:
    """Map exactly ``M`` to ``man`` and any other value, including null, to ``female``."""
    return when(column(gender) == "M", "man").otherwise("female")
