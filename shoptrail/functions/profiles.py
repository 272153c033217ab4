"""Normalisation of the profile sex field for dashboard grouping."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from shoptrail.functions import ColumnOrName, as_column

# The labels for male and female in the profiles and on the dashboard.
MALE = "男"
FEMALE = "女"


def normalize_dashboard_sex(stored_sex: ColumnOrName) -> Column:
    """Map exactly `男` to male and every other value to female, preserving nulls."""
    stored_sex = as_column(stored_sex)
    return when(stored_sex == MALE, MALE).when(stored_sex.isNotNull(), FEMALE)
