"""An additive model that predicts each row as the sum of its group effects.

Terms are fitted sequentially, each on the residuals of the previous terms. Each term is a single
aggregation whose effects stay in a DataFrame, so it scales to high-cardinality keys such as hotels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, zeroifnull

from staymart.operators.joins import join_lookup
from staymart.operators.quantiles import exact_medians
from staymart.operators.sizes import fits_broadcast
from staymart.scratch import materialize


@dataclass(frozen=True)
class MeanTerm:
    """A term whose effect is the weighted mean residual of each group.

    ``prior`` is the weight of a pseudo-observation with residual 0, which shrinks the effects of
    small groups. Residuals are clipped to +/- ``clip`` to limit the influence of outliers.
    """

    keys: Sequence[str]
    prior: float = 0.0
    clip: float = float("inf")

    def effects(self, df: DataFrame) -> DataFrame:
        clipped = greatest(least("residual", lit(self.clip)), lit(-self.clip))
        mean = F.sum(clipped * col("weight")) / (F.sum("weight") + self.prior)
        return df.groupBy(*self.keys).agg(mean.alias("effect"))


@dataclass(frozen=True)
class MedianTerm:
    """A term using each group's unweighted median residual, for levels too far apart to clip."""

    keys: Sequence[str]

    def effects(self, df: DataFrame) -> DataFrame:
        return exact_medians(df, self.keys, "residual", "effect")


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the global mean (None without training rows) and an effects table per term."""

    mean: float | None
    effects: Sequence[DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, terms: Sequence[MeanTerm | MedianTerm]
    ) -> "AdditiveModel":
        """Fit the model. ``df`` needs the terms' keys, a ``target`` and a positive ``weight``."""
        mean = df.agg(F.sum(col("target") * col("weight")) / F.sum("weight")).first()[0]
        df, effect_dfs = cls(mean, []).predict(df), []
        for term in terms:
            if effect_dfs:
                df = _add_effects(df, effect_dfs[-1])
                # Materialize after a shuffle join so that later terms do not recompute it.
                df = df if fits_broadcast(effect_dfs[-1]) else materialize(df)
            residuals = df.withColumn("residual", col("target") - col("estimate"))
            effect_dfs.append(materialize(term.effects(residuals)))
        return cls(mean, effect_dfs)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column. Groups unseen in training have an effect of 0."""
        df = df.withColumn("estimate", lit(self.mean).cast("double"))
        for effect_df in self.effects:
            df = _add_effects(df, effect_df)
        return df


def _add_effects(df: DataFrame, effect_df: DataFrame) -> DataFrame:
    joined = join_lookup(df, effect_df, effect_df.drop("effect").columns, "left")
    return joined.withColumn("estimate", col("estimate") + zeroifnull("effect")).drop(
        "effect"
    )
