"""DuckDB reference queries for ``estimates``, where the results can be expressed in SQL."""

from stratafill.plans.shared_sql import (
    PHONE_SURVEY,
    explode_dimensions,
    recoded_interviews,
    crosstab_sql,
)

CASES_BY_AGE = f"""
    SELECT age_p, count(*) AS n, sum(is_diabetic)::BIGINT AS cases, avg(is_diabetic) AS prevalence
    FROM {recoded_interviews()} GROUP BY ALL"""

_PHONE_ROWS_WITH_RATES = f"""(
    FROM {PHONE_SURVEY} JOIN (SELECT sex, ageg5yr, imprace, avg(is_diabetic) AS rate FROM {recoded_interviews()} GROUP BY ALL)
    USING (sex, ageg5yr, imprace) WHERE llcpwt > 0)"""

WEIGHTED_PREVALENCE = f"""
    SELECT dimension, level, count(*) AS n_phone, sum(llcpwt) AS population,
           sum(llcpwt * rate) AS expected_cases, expected_cases / population AS prevalence
    FROM {explode_dimensions(_PHONE_ROWS_WITH_RATES)} GROUP BY dimension, level"""

AGE_STANDARDIZED_PREVALENCE = f"""
    SELECT sex, imprace, sum(size)::BIGINT AS n, sum(size * rate) / sum(size) AS crude,
           sum(standard * rate) / sum(standard) AS standardized, count(*)::INT AS n_bands
    FROM (SELECT sex, imprace, ageg5yr, count(*) AS size, avg(is_diabetic) AS rate FROM {recoded_interviews()} GROUP BY ALL)
    JOIN (SELECT ageg5yr, sum(llcpwt) AS standard FROM {PHONE_SURVEY} WHERE llcpwt > 0 GROUP BY ALL) USING (ageg5yr)
    WHERE ageg5yr BETWEEN 1 AND 13 AND sex IS NOT NULL AND imprace IS NOT NULL GROUP BY ALL"""

_WEIGHTED_INTERVIEWS = f"""(
    FROM {recoded_interviews()} JOIN (SELECT sex, ageg5yr, imprace, count(*)::DOUBLE AS w FROM {PHONE_SURVEY} GROUP BY ALL)
    USING (sex, ageg5yr, imprace))"""

PREVALENCE_INTERVALS = f"""
    SELECT dimension, level, n_respondents, p AS prevalence, m AS n_effective,
           if(p = 0, 0, (centre - margin) / (m + z * z)) AS ci_low, (centre + margin) / (m + z * z) AS ci_high
    FROM (SELECT *, 1.96::DOUBLE AS z, m * p + z * z / 2 AS centre, z * sqrt(m * p * (1 - p) + z * z / 4) AS margin
          FROM (SELECT dimension, level, count(*) AS n_respondents, sum(w * is_diabetic) / sum(w) AS p,
                       sum(w) * sum(w) / sum(w * w) AS m
                FROM {explode_dimensions(_WEIGHTED_INTERVIEWS)} GROUP BY ALL))"""

CROSSTAB_WITH_MARGINS = crosstab_sql(PHONE_SURVEY, "ageg5yr", "imprace")
