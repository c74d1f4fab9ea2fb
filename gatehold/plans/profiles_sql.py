"""DuckDB SQL for the results of ``profiles``."""

from itertools import combinations

from gatehold.plans.inputs_sql import ALL_FEATURES, JOINED, format_each


def _unpivot_features_sql(columns: str) -> str:
    """Build SQL that unpivots the joined examples into ``feature`` and ``value`` columns."""
    return f"""
        SELECT flight_year, label, unnest([{format_each("'{}'", columns)}]) AS feature,
            unnest([{columns}]) AS value
        FROM ({JOINED})"""


def _correlation_sql(col_a: str, col_b: str) -> str:
    has_variance = f"min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b})"
    corr_expr = f"CASE WHEN {has_variance} THEN corr({col_a}, {col_b}) END"
    return f"{{column_a: '{col_a}', column_b: '{col_b}', n_rows: count(*), correlation: {corr_expr}}}"


_CORRELATION_COLUMNS = sorted(f"{ALL_FEATURES}, dep_delay, label".split(", "))
_DRIFT_COLUMNS = f"{ALL_FEATURES}, label"

LATE_RATE_BY_FEATURE = f"""
    WITH widths AS (
        SELECT *, CASE feature WHEN 'distance' THEN 250 WHEN 'awnd' THEN 5 WHEN 'prcp' THEN 0.25
                               WHEN 'tmax' THEN 10 WHEN 'tmin' THEN 10 ELSE 1 END AS width
        FROM ({_unpivot_features_sql(ALL_FEATURES)}))
    SELECT *, late_rate / (SELECT nullif(avg(label), 0) FROM ({JOINED})) AS lift
    FROM (SELECT feature, floor(value / width) * width AS band_start, count(*) AS n_rows,
              count(*) FILTER (label = 1) AS n_late, avg(label) AS late_rate
          FROM widths GROUP BY ALL)"""

FEATURE_CORRELATIONS = f"""
    SELECT unnest([{", ".join(_correlation_sql(a, b) for a, b in combinations(_CORRELATION_COLUMNS, 2))}],
                  recursive := true)
    FROM ({JOINED}) WHERE flight_year = 2007"""

FEATURE_DRIFT = f"""
    WITH split AS (
        SELECT feature, value, CASE WHEN flight_year = 2007 THEN value END AS train,
            CASE WHEN flight_year = 2008 THEN value END AS test
        FROM ({_unpivot_features_sql(_DRIFT_COLUMNS)})),
    placed AS (
        SELECT *, count(train) OVER so_far / nullif(count(train) OVER whole, 0) AS train_share,
            count(test) OVER so_far / nullif(count(test) OVER whole, 0) AS test_share,
            test NOT BETWEEN min(train) OVER whole AND max(train) OVER whole AS outside
        FROM split
        WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value))
    SELECT feature, count(train) AS n_train, count(test) AS n_test, avg(train) AS train_mean,
        avg(test) AS test_mean, max(abs(train_share - test_share)) AS ks_distance,
        sum(outside::INT)::BIGINT AS n_outside
    FROM (SELECT unnest([{format_each("'{}'", _DRIFT_COLUMNS)}]) AS feature) LEFT JOIN placed USING (feature)
    GROUP BY feature"""

BEST_GINI_SPLITS = f"""
    WITH counts AS (
        SELECT feature, value, count(*) AS n, count(*) FILTER (label = 1) AS late
        FROM ({_unpivot_features_sql(ALL_FEATURES)}) WHERE flight_year = 2007 GROUP BY ALL),
    sides AS (
        SELECT feature, (value + lead(value) OVER so_far) / 2 AS threshold,
            (sum(n) OVER so_far)::BIGINT AS n_left, (sum(late) OVER so_far)::BIGINT AS late_left,
            (sum(n) OVER whole)::BIGINT - n_left AS n_right,
            (sum(late) OVER whole)::BIGINT - late_left AS late_right
        FROM counts
        WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)),
    shares AS (
        SELECT *, n_left + n_right AS n, (late_left + late_right) / n AS p,
            late_left / n_left AS p_left, late_right / n_right AS p_right
        FROM sides WHERE threshold IS NOT NULL)
    SELECT feature, threshold,
        2 * p * (1 - p) - n_left / n * 2 * p_left * (1 - p_left)
            - n_right / n * 2 * p_right * (1 - p_right) AS gain,
        n_left, late_left, n_right, late_right
    FROM shares
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(gain, 14) DESC, threshold) = 1"""

FEATURE_BIN_EDGES = f"""
    SELECT feature, unnest(range(1, 100))::INT AS edge_no,
        unnest([sorted[ceil(len(sorted) * k / 100)::BIGINT] FOR k IN range(1, 100)]) AS edge,
        len(sorted) AS n_train
    FROM (SELECT feature, list(value ORDER BY value) AS sorted
          FROM ({_unpivot_features_sql(ALL_FEATURES)}) WHERE flight_year = 2007 GROUP BY ALL)"""
