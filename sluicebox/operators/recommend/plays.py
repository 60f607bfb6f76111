"""Play count prediction using the baseline predictor of Koren (2008) on a log scale."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import NoTrainingRows
from sluicebox.runtime import materialize_next_state


@dataclass(frozen=True)
class PlayModel:
    """Models ln(1 + plays) as the global ``mean`` plus ``user_effect`` and ``artist_effect`` from lookup tables."""

    mean: float
    users: DataFrame
    artists: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_plays`` to ``(user_id, artist_id)`` rows. Unseen users and artists get an effect of 0."""
        with_effects = pairs.join(self.users, "user_id", "left").join(
            self.artists, "artist_id", "left"
        )
        log_plays = (
            self.mean + F.zeroifnull("user_effect") + F.zeroifnull("artist_effect")
        )
        return with_effects.select(
            *pairs.columns,
            F.expm1(F.greatest(log_plays, F.lit(0.0))).alias("predicted_plays"),
        )


def fit_play_model(
    plays: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-3
) -> PlayModel:
    """Fit a ridge regression on ``(user_id, artist_id, plays)`` rows, alternating between user and artist effects.

    ``shrinkage`` is a pseudo-count that regularises each effect towards 0. Fitting stops once an iteration's
    relative improvement in the penalised squared error is at most ``tolerance``.
    """
    log_plays = plays.select(
        "user_id", "artist_id", F.log1p(F.greatest("plays", F.lit(0))).alias("level")
    )
    (mean,) = log_plays.agg(F.avg("level")).first()
    if mean is None:
        raise NoTrainingRows

    def fit_effects(entity_type: str, fixed_effects: DataFrame) -> DataFrame:
        join_key, effect_col, _ = fixed_effects.columns
        residual = F.col("level") - mean - F.zeroifnull(effect_col)
        effect = F.sum(residual) / (F.count("*") + shrinkage)
        error = F.sum(residual * residual) - effect * F.sum(residual)
        grouped = log_plays.join(
            fixed_effects.select(join_key, effect_col), join_key, "left"
        ).groupBy(f"{entity_type}_id")
        return grouped.agg(
            effect.alias(f"{entity_type}_effect"), error.alias(f"{entity_type}_error")
        )

    users = artists = plays.sparkSession.createDataFrame(
        [], "artist_id long, artist_effect double, error double"
    )
    loss = math.inf
    while True:
        users = materialize_next_state(users, fit_effects("user", artists))
        artists = materialize_next_state(artists, fit_effects("artist", users))
        loss_terms = artists.select("artist_error").union(
            users.select(shrinkage * F.col("user_effect") ** 2)
        )
        prev_loss, (loss,) = loss, loss_terms.agg(F.sum("artist_error")).first()
        if prev_loss - loss <= tolerance * abs(loss):
            return PlayModel(mean, users, artists)
