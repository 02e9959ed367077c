"""Normalization of manually entered names and labels."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

from platescore.functions.scoring import NEGATIVE, POSITIVE


def normalize_spaces(text: Column) -> Column:
    """Trim and collapse repeated spaces. Return null if the result is empty."""
    return nullif(regexp_replace(trim(text), " {2,}", " "), lit(""))


def clean_name(text: Column) -> Column:
    """Normalize the spaces in a name and convert it to Unicode NFC and lowercase.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it after aggregation.
    """

    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name).lower(), na_action="ignore"
        )

    return to_nfc_lowercase(normalize_spaces(text))


def intended_label(evaluation: Column) -> Column:
    """Return the scoring label matching ``evaluation``, ignoring surrounding spaces and ASCII case, or null."""
    label_matches = [
        when(evaluation.rlike(rf"(?i)\A *{label} *\z"), label)
        for label in (POSITIVE, NEGATIVE)
    ]
    return coalesce(
        when(evaluation.isin(POSITIVE, NEGATIVE), evaluation), *label_matches
    )
