"""DuckDB reference queries for ``coding``."""

from stratafill.plans.shared_sql import (
    CORRECTED_AGE_BAND,
    CORRECTED_RACE,
    ORIGINAL_AGE_BAND,
    ORIGINAL_RACE,
    PHONE_SURVEY,
    recoded_interviews,
)

_HARMONIZED = "record_id, sex AS sex_1, mracbpi2, hispan_i, age_p, dibev1, imprace, ageg5yr, is_diabetic"

HARMONIZE_SURVEY = f"SELECT {_HARMONIZED} FROM {recoded_interviews()}"

HARMONIZE_SURVEY_CORRECTED = (
    f"SELECT {_HARMONIZED} FROM {recoded_interviews(corrected=True)}"
)

RECODE_DISAGREEMENT = f"""
    SELECT field_name, original_code, corrected_code, count(*) AS n, count(*) FILTER (dibev1 = 1) AS cases,
           original_code IS DISTINCT FROM corrected_code AS changed
    FROM (SELECT 'race' AS field_name, {ORIGINAL_RACE} AS original_code, {CORRECTED_RACE} AS corrected_code, dibev1
          FROM interview_survey
          UNION ALL SELECT 'age_band', {ORIGINAL_AGE_BAND}, {CORRECTED_AGE_BAND}, dibev1 FROM interview_survey)
    GROUP BY ALL"""

_RULE_MATCHES = " AND ".join(
    f"({field}_lo IS NULL OR {field} >= {field}_lo) AND ({field}_hi IS NULL OR {field} <= {field}_hi)"
    for field in ("hispan_i", "mracbpi2", "age_p")
)

RECODE_BY_RULES = f"""
    SELECT record_id, scheme, first(rule_id ORDER BY priority, rule_id) FILTER ({_RULE_MATCHES}) AS rule_id,
           first(target_code ORDER BY priority, rule_id) FILTER ({_RULE_MATCHES}) AS target_code
    FROM (SELECT *, unnest((SELECT list(DISTINCT scheme) FROM recode_rules)) AS scheme FROM interview_survey)
    JOIN recode_rules USING (scheme) GROUP BY record_id, scheme"""

VALIDATE_SURVEY_CODES = " UNION ALL ".join(
    f"""(WITH judged AS (
             SELECT *, EXISTS (FROM survey_codes c WHERE c.survey = '{survey}' AND c.field_name = v.field_name
                               AND code_value = v.answer) AS listed
             FROM (SELECT record_id, unnest({fields}) AS field_name, unnest([{", ".join(fields)}]) AS answer
                   FROM {table}) v)
         SELECT '{survey}' AS survey, field_name, count(record_id) - count(answer) AS n_missing,
                count(answer) FILTER (listed) AS n_valid, count(answer) FILTER (NOT listed) AS n_invalid,
                (SELECT count(DISTINCT record_id) FROM judged WHERE answer IS NOT NULL AND NOT listed) AS n_rejected
         FROM (SELECT unnest({fields}) AS field_name) LEFT JOIN judged USING (field_name) GROUP BY field_name)"""
    for survey, table, fields in (
        (
            "interview",
            "interview_survey",
            ["sex", "mracbpi2", "hispan_i", "age_p", "dibev1"],
        ),
        ("phone", PHONE_SURVEY, ["sex", "ageg5yr", "imprace"]),
    )
)

STACK_SURVEYS = f"""
    SELECT source_table, record_id, survey_year, sex, mracbpi2, hispan_i, age_p, dibev1, ageg5yr, imprace,
           llcpwt, received_at
    FROM (SELECT 'interview_survey' AS source_table, * FROM interview_survey
          UNION ALL BY NAME SELECT 'interview_pilot' AS source_table, * FROM interview_pilot
          UNION ALL BY NAME SELECT 'phone_survey' AS source_table, * FROM {PHONE_SURVEY})"""
