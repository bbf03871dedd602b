"""Model interpretation: map a trained classifier's hashed text features back to word stems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.models.examples import FeatureProfile
from starsift.models.linear import LinearModel
from starsift.operators.term_reports import with_slots
from starsift.plans.ordering import top_n_per_group
from starsift.sources.tables import local_table


def get_top_text_features(
    model: LinearModel,
    profile: FeatureProfile,
    text_span: range,
    stems: DataFrame,
    n: int = 25,
) -> DataFrame:
    """Return the top ``n`` text hash slots by effect per direction, with their most frequent stems.

    A slot's effect is its coefficient times its training standard deviation, which makes rare and
    common terms comparable. ``stems`` holds the ``n_occurrences`` of each ``stem``.
    """
    effects = profile.varying.stddev.loc[model.features] * model.coefficients
    text_effects = effects.loc[text_span.start : text_span.stop - 1]
    ranked = {
        "positive": text_effects[text_effects > 0].nlargest(n),
        "negative": text_effects[text_effects < 0].nsmallest(n),
    }
    rows = [
        (direction, rank, feature - text_span.start, effect)
        for direction, top_effects in ranked.items()
        for rank, (feature, effect) in enumerate(
            sorted(top_effects.items(), key=_effect_sort_key), start=1
        )
    ]
    schema = "direction string, term_rank int, slot int, effect double"
    slots = F.broadcast(local_table(stems.sparkSession, rows, schema))
    candidates = with_slots(stems, [len(text_span)]).join(slots, "slot")
    top_stems = top_n_per_group(
        candidates, ["slot"], [F.desc("n_occurrences"), "stem"], 1, "stem_rank"
    )
    return top_stems.select("direction", "term_rank", "slot", "stem", "effect")


def _effect_sort_key(entry: tuple[int, float]) -> tuple[float, int]:
    feature, effect = entry
    return -abs(effect), feature
