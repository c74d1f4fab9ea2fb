"""DuckDB SQL for the results of ``evaluation``."""

from gatehold.plans.inputs_sql import ALL_FEATURES, JOINED

COUNTS = """
    count(*) FILTER (prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (prediction = 0 AND label = 0) AS tn,
    count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn"""
RATIOS = """
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    CASE WHEN tp > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
    (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy"""

_USABLE_LINEAR_MODELS = """
    SELECT * FROM linear_models
    WHERE isfinite(intercept) AND len([weight FOR weight IN weights IF NOT isfinite(weight)]) = 0"""


def linear_scores_sql(examples_sql: str) -> str:
    """Return SQL that scores each row of ``examples_sql`` with every valid linear model."""
    products = (
        f"[coalesce(model.weights[i], 0) * [{ALL_FEATURES}][i] FOR i IN range(1, 12)]"
    )
    return f"""
        SELECT *, model.model_name, list_sum({products}) AS weighted_sum,
            model.intercept + weighted_sum AS margin,
            1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
        FROM (SELECT *, unnest((SELECT list(m) FROM ({_USABLE_LINEAR_MODELS}) m)) AS model
              FROM ({examples_sql}))"""


def _tree_scores_sql(examples_sql: str) -> str:
    return f"""
        WITH RECURSIVE walk AS (
            SELECT root.model_name, root.tree_no, root.node_no, root.node_class,
                record_id, obs_id, label, [{ALL_FEATURES}] AS features
            FROM (SELECT *, unnest((SELECT list(n) FROM tree_nodes n WHERE node_no = 1)) AS root
                  FROM ({examples_sql}))
            UNION ALL
            SELECT walk.model_name, walk.tree_no, child.node_no, child.node_class,
                record_id, obs_id, label, features
            FROM walk JOIN tree_nodes here USING (model_name, tree_no, node_no)
            JOIN tree_nodes child
                ON child.model_name = here.model_name AND child.tree_no = here.tree_no
                AND child.node_no = 2 * here.node_no::HUGEINT
                    + (features[here.feature_no + 1] > here.threshold)::INT
            WHERE here.feature_no BETWEEN 0 AND 10 AND isfinite(here.threshold)),
        votes AS (
            SELECT model_name, record_id, obs_id, tree_no, arg_max(node_class, node_no) AS vote
            FROM walk GROUP BY ALL),
        wanted AS (
            SELECT unnest((SELECT list(DISTINCT model_name) FROM tree_nodes)) AS model_name,
                record_id, obs_id, label
            FROM ({examples_sql}))
        SELECT model_name, record_id, obs_id, label, count(vote)::INT AS n_trees,
            (count(*) FILTER (vote = 1))::INT AS late_votes,
            (2 * late_votes > n_trees)::DOUBLE AS prediction
        FROM wanted LEFT JOIN votes USING (model_name, record_id, obs_id)
        GROUP BY model_name, record_id, obs_id, label"""


def scores(examples_sql: str) -> str:
    """Return SQL for the predictions of all stored models on ``examples_sql``."""
    columns = "model_name, record_id, obs_id, label, prediction"
    return f"""
        SELECT 'linear' AS kind, {columns} FROM ({linear_scores_sql(examples_sql)})
        UNION ALL SELECT 'tree', {columns} FROM ({_tree_scores_sql(examples_sql)})"""


def _format_ratio_sql(numerator: str, denominator: str) -> str:
    hundredths = (
        f"((200 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))"
    )
    return f"printf('%d.%02d', {hundredths} // 100, {hundredths} % 100)"


def _format_metrics_sql(factor: int) -> str:
    return f"""
        {_format_ratio_sql(f"{factor} * tp", "tp + fp")} AS precision,
        {_format_ratio_sql(f"{factor} * tp", "tp + fn")} AS recall,
        CASE WHEN tp > 0 THEN {_format_ratio_sql(f"{factor} * 2 * tp", "2 * tp + fp + fn")} END AS f1,
        {_format_ratio_sql(f"{factor} * (tp + tn)", "tp + tn + fp + fn")} AS accuracy"""


_LINEAR_SCORES = linear_scores_sql(JOINED)

SCORE_LINEAR_MODELS = f"""
    SELECT model_name, record_id, obs_id, label, margin, probability, prediction
    FROM ({_LINEAR_SCORES})"""

SCORE_TREE_MODELS = _tree_scores_sql(JOINED)

SCORE = scores(JOINED)

CONFUSION_COUNTS = f"""
    WITH models AS (
        SELECT 'linear' AS kind, model_name FROM ({_USABLE_LINEAR_MODELS})
        UNION SELECT 'tree', model_name FROM tree_nodes)
    SELECT kind, model_name, {COUNTS}
    FROM models LEFT JOIN ({SCORE}) USING (kind, model_name) GROUP BY ALL"""

CLASSIFICATION_METRICS = f"SELECT *, {RATIOS} FROM ({CONFUSION_COUNTS})"

METRICS_REPORT = f"""
    WITH counts AS MATERIALIZED ({CONFUSION_COUNTS})
    SELECT kind, model_name, 'percent' AS style, tp || '.00' AS tp, tn || '.00' AS tn,
        fp || '.00' AS fp, fn || '.00' AS fn, {_format_metrics_sql(100)}
    FROM counts
    UNION ALL
    SELECT kind, model_name, 'fraction', NULL, NULL, NULL, NULL, {_format_metrics_sql(1)} FROM counts"""

METRICS_BY_SEGMENT = f"""
    SELECT * EXCLUDE (late_share), {RATIOS},
        greatest(late_share, 1 - late_share) AS baseline_accuracy
    FROM (SELECT kind, model_name, origin, flight_year, flight_month::INT AS flight_month,
              {COUNTS}, avg(label) AS late_share
          FROM ({SCORE}) JOIN ({JOINED}) USING (record_id, obs_id, label) GROUP BY ALL)"""

RANKING_QUALITY = f"""
    WITH ranked AS (
        SELECT model_name, label,
            rank() OVER upwards + (count(*) OVER (PARTITION BY model_name, weighted_sum) - 1) / 2
                AS mid_rank,
            avg(label) OVER (PARTITION BY model_name ORDER BY weighted_sum DESC) AS late_share
        FROM ({_LINEAR_SCORES}) WINDOW upwards AS (PARTITION BY model_name ORDER BY weighted_sum))
    SELECT model_name, count(*) FILTER (label = 1) AS n_late,
        count(*) FILTER (label = 0) AS n_on_time,
        (sum(mid_rank * label) - n_late * (n_late + 1) / 2) / nullif(n_late * n_on_time, 0)
            AS roc_auc,
        avg(late_share) FILTER (label = 1) AS average_precision
    FROM ranked GROUP BY model_name"""

DECISION_THRESHOLD_CURVE = f"""
    WITH warned AS (
        SELECT *, (probability > cutoff_percent / 100)::DOUBLE AS prediction
        FROM (SELECT model_name, label, probability, unnest(range(1, 100))::INT AS cutoff_percent
              FROM ({_LINEAR_SCORES})))
    SELECT *, {RATIOS}
    FROM (SELECT model_name, cutoff_percent, {COUNTS} FROM warned GROUP BY ALL)"""

CALIBRATION_TABLE = f"""
    SELECT model_name, least(floor(probability * 10), 9)::INT AS band, count(*) AS n_rows,
        count(*) FILTER (label = 1) AS n_late, avg(label) AS late_rate,
        avg(probability) AS mean_probability, avg((probability - label) ** 2) AS brier_score
    FROM ({_LINEAR_SCORES}) GROUP BY ALL"""

PAIRED_MODEL_TEST = f"""
    WITH verdicts AS MATERIALIZED (
        SELECT kind || ':' || model_name AS model, record_id, obs_id, prediction = label AS is_right
        FROM ({SCORE}))
    SELECT a.model AS model_a, b.model AS model_b,
        count(*) FILTER (a.is_right AND b.is_right) AS both_right,
        count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
        count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b,
        count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
        (only_a - only_b) ** 2 / nullif(only_a + only_b, 0) AS chi_square,
        coalesce(chi_square > 3.841, false) AS significant
    FROM verdicts a JOIN verdicts b USING (record_id, obs_id)
    WHERE a.model < b.model GROUP BY model_a, model_b"""
