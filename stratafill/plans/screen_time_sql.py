"""DuckDB reference SQL for the ``screen_time`` queries that can be expressed in SQL."""

from stratafill.plans.shared_sql import (
    COMPLETE_INDIVIDUALS,
    INDIVIDUALS,
    SUBJECTS,
    histograms,
    null_if_missing,
)

IMPUTATION_HISTOGRAMS = histograms(
    f"""(
    WITH kept AS (SELECT perceived_average_screen_time AS x FROM {COMPLETE_INDIVIDUALS})
    SELECT 'original' AS panel, 10 AS bins, perceived_average_screen_time AS x FROM {INDIVIDUALS}
    UNION ALL SELECT 'baseline', 5, val FROM baseline_sample
    UNION ALL SELECT 'mean', 5, if(x = -1, (SELECT sum(x) / nullif(count(nullif(x, -1)), 0) FROM kept), x) FROM kept
    UNION ALL SELECT 'median', 5, if(x = -1, (SELECT median(nullif(x, -1)) FROM kept), x) FROM kept
    UNION ALL SELECT 'random', 5, if(x = -1, (SELECT min(x) + (max(x) - min(x)) * 0.5 FROM kept), x) FROM kept)"""
)

SPLIT_SENTINEL_ROWS = f"""
    SELECT uuid, CASE WHEN x IS NULL THEN 'null' WHEN isnan(x) THEN 'nan' WHEN x = -1 THEN 'sentinel'
                      ELSE 'observed' END AS value_kind,
           value_kind <> 'observed' AS is_missing, {null_if_missing("x")} AS clean_value, if(x = -1, 'sentinel', 'other') AS side
    FROM (SELECT uuid, perceived_average_screen_time AS x FROM individuals)"""

SCREEN_TIME_SUMMARY = f"""
    SELECT phone_system, column_name, count(*) AS n_rows, count(*) FILTER (x = -1) AS n_sentinel,
           sum(x) AS raw_sum, min(x) AS raw_min, max(x) AS raw_max, count(v) AS n_valid, avg(v) AS mean,
           median(v) AS median, stddev_samp(v) AS stddev, sum(x) / nullif(count(v), 0) AS biased_mean
    FROM (SELECT *, nullif(x, -1) AS v FROM {INDIVIDUALS}
          UNPIVOT INCLUDE NULLS (x FOR column_name IN (perceived_average_screen_time, actual_average_screen_time)))
    GROUP BY ALL"""

FLAG_HEAVY_USERS = f"""
    SELECT *, count(*) FILTER (is_heavy) OVER (PARTITION BY age) AS n_heavy
    FROM (SELECT uuid, age, avg(actual) OVER peers + stddev_samp(actual) OVER peers AS threshold,
                 coalesce(actual - threshold > 1e-9, false) AS is_heavy
          FROM {SUBJECTS} WINDOW peers AS (PARTITION BY age))"""

IMPUTE_GROUP_MEAN = f"""
    SELECT uuid, coalesce(s.perceived, avg(s.perceived) OVER peers) AS perceived,
           coalesce(s.actual, avg(s.actual) OVER peers) AS actual,
           s.perceived IS NULL AS perceived_was_missing, s.actual IS NULL AS actual_was_missing
    FROM {SUBJECTS} s WINDOW peers AS (PARTITION BY gender, phone_system)"""
