"""DuckDB reference queries for the exact model explanation jobs."""

from pluvion.plans.shared_sql import (
    SCORABLE,
    feature_value,
    linear_scores,
    tree_scores_sql,
)
from pluvion.plans.whatif_sql import override_feature_sql

PARTIAL_DEPENDENCE = f"""
    WITH {SCORABLE},
    points AS (
        SELECT s.*, feature, k::INT AS point_no, lo + k * (hi - lo) / 59 AS feature_value
        FROM scorable s, feature_catalog, range(60) p(k) WHERE feature IN ('max_temp', 'humidity_3pm'))
    SELECT feature, point_no, feature_value, avg(prob) AS mean_prob, count(*) AS n_rows
    FROM {tree_scores_sql(override_feature_sql("points"), "obs_id, feature, point_no, feature_value", "rain_boost")} GROUP BY ALL"""

LINEAR_CONTRIBUTIONS = f"""
    WITH {SCORABLE},
    cells AS (
        SELECT feature, weight / spread * {feature_value("feature")} AS term FROM scorable r, model_terms
        WHERE model_name = 'rain_logit' AND feature <> 'intercept'),
    summary AS (
        SELECT feature, avg(abs(c)) AS mean_abs_value, min(c) AS min_value, max(c) AS max_value, count(*) AS n_rows
        FROM (SELECT feature, term - avg(term) OVER (PARTITION BY feature) AS c FROM cells) GROUP BY feature)
    SELECT *, row_number() OVER (ORDER BY mean_abs_value DESC, feature)::INT AS rank_no,
           (SELECT avg(raw) FROM {linear_scores("scorable", "obs_id", "rain_logit")}) AS base_value
    FROM summary QUALIFY rank_no <= 20"""
