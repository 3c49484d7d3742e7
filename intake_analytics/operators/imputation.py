"""Group-mean imputation of missing measurements."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bool_or, coalesce, count_if

from intake_analytics.functions.numeric import exact_mean, finite, round_half_even
from intake_analytics.operators.joins import lookup


@dataclass(frozen=True)
class GroupMeans:
    """Per-group means of a column's finite values; ``had_gaps`` flags null or non-finite input.

    Group sizes are usually heavily skewed, so the means are joined back rather than computed
    over a window.
    """

    column: str
    by: str
    means: DataFrame
    had_gaps: bool

    @classmethod
    def of(cls, df: DataFrame, column: str, by: str) -> "GroupMeans":
        """Compute the group means and detect missing values in a single pass."""
        value, observation = finite(column), Observation()
        stats_df = df.groupBy(by).agg(
            exact_mean(value).alias("_mean"), bool_or(value.isNull()).alias("_gap")
        )
        means_df = lookup(
            stats_df.observe(observation, count_if("_gap").alias("groups"))
        )
        return cls(column, by, means_df, had_gaps=observation.get["groups"] > 0)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute the column's missing values in ``df``, leaving null for null or unknown groups."""
        imputed_value = coalesce(finite(self.column), "_mean")
        joined_df = df.join(self.means, self.by, "left")
        return joined_df.withColumn(self.column, imputed_value).select(df.columns)


def fill_with_group_mean(
    df: DataFrame, column: str, by: str, decimals: int = 1
) -> DataFrame:
    """Impute a column's missing values with their group mean.

    If any value was missing, the whole column is then rounded to ``decimals`` places, so that
    imputed and measured values have the same precision.
    """
    means = GroupMeans.of(df, column, by)
    imputed_df = means.fill(df)
    return (
        imputed_df.withColumn(column, round_half_even(column, decimals))
        if means.had_gaps
        else imputed_df
    )
