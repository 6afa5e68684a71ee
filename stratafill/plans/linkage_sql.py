"""DuckDB reference SQL for the ``linkage`` queries. Pairs are enumerated explicitly where feasible."""

from stratafill.plans.shared_sql import (
    PHONE_SURVEY,
    recoded_interviews,
    pair_report,
    pairs,
)

LINKED_PREVALENCE = pair_report(pairs())

LINKED_PREVALENCE_CORRECTED = pair_report(pairs(recoded_interviews(corrected=True)))

PREVALENCE_CUBE = f"""
    SELECT sex::INT AS sex, ageg5yr::INT AS ageg5yr, imprace::INT AS imprace, count(*) AS n,
           sum(is_diabetic)::BIGINT AS cases, avg(is_diabetic) AS prevalence
    FROM {pairs()} GROUP BY CUBE (sex, ageg5yr, imprace) HAVING n > 0"""

LINKAGE_COVERAGE = f"""
    SELECT *, CASE WHEN sex + ageg5yr + imprace IS NULL THEN 'missing_key' WHEN n_phone = 0 THEN 'interview_only'
                   WHEN n_interview = 0 THEN 'phone_only' ELSE 'linked' END AS status,
           if(status = 'linked', n_phone * n_interview, 0) AS n_pairs
    FROM (SELECT sex, ageg5yr, imprace, count(*) FILTER (by_phone) AS n_phone,
                 count(*) FILTER (NOT by_phone) AS n_interview
          FROM (SELECT sex, ageg5yr, imprace, true AS by_phone FROM {PHONE_SURVEY}
                UNION ALL SELECT sex, ageg5yr, imprace, false FROM {recoded_interviews()})
          GROUP BY ALL)"""

LINKAGE_KEY_SENSITIVITY = " UNION ALL ".join(
    f"""SELECT '{name}' AS key_set, coalesce(sum(p), 0)::BIGINT AS n_phone,
               coalesce(sum(i), 0)::BIGINT AS n_interview, coalesce(sum(p * i), 0)::BIGINT AS n,
               coalesce(sum(p * c), 0)::BIGINT AS cases, sum(p * c) / sum(p * i) AS prevalence
        FROM (SELECT {keys}, count(*) AS p FROM {PHONE_SURVEY} GROUP BY ALL)
        JOIN (SELECT {keys}, count(*) AS i, sum(is_diabetic) AS c FROM {recoded_interviews()} GROUP BY ALL) USING ({keys})"""
    for name, keys in {
        "sex": "sex",
        "sex_band": "sex, ageg5yr",
        "sex_race": "sex, imprace",
        "sex_band_race": "sex, ageg5yr, imprace",
    }.items()
)

LINKED_PAIR_COUNTS = f"""
    SELECT record_id, sex, ageg5yr, imprace, llcpwt, dibev1, count(*) AS n_pairs FROM {pairs()} GROUP BY ALL"""

LINKED_PAIRS_EXPORT = f"SELECT sex, ageg5yr, imprace, llcpwt, dibev1 FROM {pairs(recoded_interviews('interview_pilot'))}"

LINKED_RECORDS_EXPORT = f"""
    SELECT p.record_id AS phone_record_id, p.* EXCLUDE record_id, i.record_id AS interview_record_id, dibev1
    FROM {PHONE_SURVEY} p JOIN {recoded_interviews("interview_pilot")} i USING (sex, ageg5yr, imprace)"""

PREVALENCE_FROM_SAVED_PAIRS = pair_report(pairs(recoded_interviews("interview_pilot")))

YEARLY_PREVALENCE_REFRESH = pair_report(
    pairs(keys="survey_year, sex, ageg5yr, imprace"), by="survey_year,"
)
