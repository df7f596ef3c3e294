"""The four dashboard filters and their available options."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from payatlas.functions.labels import codes_to_labels
from payatlas.operators.facets import FacetSelections, distinct_facet_values
from payatlas.operators.ordering import with_row_number
from payatlas.rules import EXPERIENCE_LABELS

FACETS = ("work_year", "country", "job_title", "experience_level")

_EXPERIENCE_CODES = {label: code for code, label in EXPERIENCE_LABELS.items()}


@dataclass(frozen=True)
class Selection:
    """The values selected in each filter.

    A filter set to ``None`` matches every non-null value; an empty one matches nothing.
    ``experience`` accepts labels such as ``Senior``; any other value is matched as is.
    """

    years: Collection[int] | None = None
    countries: Collection[str] | None = None
    titles: Collection[str] | None = None
    experience: Collection[str] | None = None

    def __post_init__(self) -> None:
        for name, values in vars(self).items():
            if isinstance(values, str):
                raise TypeError(
                    f"{name} takes a list of values, not the text {values!r}"
                )

    def choices(self) -> FacetSelections:
        """Return the selected values per column, with experience labels mapped to codes."""
        levels = self.experience
        if levels is not None:
            levels = [_EXPERIENCE_CODES.get(label, label) for label in levels]
        return dict(
            zip(FACETS, (self.years, self.countries, self.titles, levels), strict=True)
        )


SELECT_ALL = Selection()


def build_facet_options(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the options of each filter, with their ``label`` and ``sort_position``.

    Years sort numerically, countries and titles by code point. Experience levels are unordered.
    ``scope`` names grouping columns; each group gets its own option lists.
    """
    facet = col("facet")
    value = col("facet_value")
    year = when(facet == "work_year", value.try_cast("bigint"))
    values = distinct_facet_values(records, FACETS, scope)
    numbered = with_row_number(values, [*scope, "facet"], [year, value], "position")
    is_level = facet == "experience_level"
    return numbered.select(
        *scope,
        facet,
        value,
        when(is_level, codes_to_labels(value, EXPERIENCE_LABELS))
        .otherwise(value)
        .alias("label"),
        when(~is_level, col("position")).alias("sort_position"),
    )


def build_experience_options(records: DataFrame) -> DataFrame:
    """Return each distinct non-null experience ``code`` with its ``label``."""
    code = col("experience_level")
    codes = records.select(code).where(code.isNotNull()).distinct()
    return codes.select(
        code.alias("code"), codes_to_labels(code, EXPERIENCE_LABELS).alias("label")
    )
