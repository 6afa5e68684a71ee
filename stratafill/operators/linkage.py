"""Link the phone survey to the interview survey on sex, age band and race.

The join is many-to-many on a key with about 170 distinct values, so the number of pairs grows quadratically with
the input. Only ``link_surveys`` enumerates pairs. Everything else multiplies the per-stratum counts of each side,
which gives the same results in one pass over both tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import observed, require_columns
from stratafill.functions.recodes import indicator, recode_age_band, recode_race
from stratafill.operators.joins import lookup_join
from stratafill.operators.missing import drop_incomplete, missing_to_null
from stratafill.operators.reshape import to_long, add_missing_labels
from stratafill.session import materialize

STRATUM = ["sex", "ageg5yr", "imprace"]
INTERVIEW_ANSWERS = ["sex", "mracbpi2", "hispan_i", "age_p", "dibev1"]
PHONE_ANSWERS = [*STRATUM, "llcpwt"]

USABLE_WEIGHT = "if(llcpwt > 0 AND NOT isnan(llcpwt), llcpwt, NULL)"
HAS_KEYS = " AND ".join(f"{key} IS NOT NULL" for key in STRATUM)
IS_LINKED = f"{HAS_KEYS} AND n_phone > 0 AND n_interview > 0"

# Pair counts overflow 64 bits once both surveys have tens of billions of rows.
PAIR_COUNT_TYPE = "decimal(38,0)"

_FAN_OUT_THRESHOLD = 64
_PAIRS_PER_TASK = 10_000_000
_MAX_TASKS = 200_000


def harmonize_survey(interview: DataFrame, compat: bool = True) -> DataFrame:
    """Add the phone survey's codes ``imprace`` and ``ageg5yr``, and the 0/1 flag ``is_diabetic``."""
    return require_columns(
        interview, INTERVIEW_ANSWERS, "The interview survey"
    ).withColumns(
        {
            "imprace": recode_race("hispan_i", "mracbpi2", compat),
            "ageg5yr": recode_age_band("age_p", compat),
            "is_diabetic": indicator("dibev1"),
        }
    )


def recode_changes(interview: DataFrame) -> DataFrame:
    """Count respondents and cases by original and corrected code, for race and age band."""
    recoded = interview.withColumns(
        {
            "race_original": recode_race("hispan_i", "mracbpi2"),
            "race_corrected": recode_race("hispan_i", "mracbpi2", compat=False),
            "age_band_original": recode_age_band("age_p"),
            "age_band_corrected": recode_age_band("age_p", compat=False),
            "is_diabetic": indicator("dibev1"),
        }
    )
    code_exprs = {
        field: f"named_struct('original_code', {field}_original, 'corrected_code', {field}_corrected)"
        for field in ("race", "age_band")
    }
    long_df = to_long(
        recoded, code_exprs, keep=["is_diabetic"], label="field_name"
    ).select("*", "value.*")
    counts = aggregate(
        long_df,
        ["field_name", "original_code", "corrected_code"],
        n="count(*)",
        cases="sum(is_diabetic)",
    )
    return with_sql_columns(counts, changed="NOT original_code <=> corrected_code")


def link_surveys(left: DataFrame, right: DataFrame, keys: ColumnNames) -> DataFrame:
    """Inner join two surveys on numerically equal keys; NULL and NaN never match.

    Join keys keep the left side's type. Put the larger table on the left, and check the output size with
    ``link_coverage`` first when both are large.
    """
    keys = as_list(keys)
    left = drop_incomplete(left, keys)
    right = materialize(drop_incomplete(right, keys))
    high_fan_out_keys = materialize(
        aggregate(right, keys, _fan_out="count(*)").filter(
            f"_fan_out > {_FAN_OUT_THRESHOLD}"
        )
    )
    if not high_fan_out_keys.isEmpty():
        matched = lookup_join(
            left.select(*quote_identifiers(keys)), high_fan_out_keys, keys, "inner"
        )
        (n_pairs,) = matched.selectExpr("sum(double(_fan_out))").first()
        if n_pairs:
            # High fan-out keys would produce oversized partitions, so repartition their rows based on the output size.
            with_fan_out = lookup_join(left, high_fan_out_keys, keys)
            n_partitions = min(int(n_pairs) // _PAIRS_PER_TASK + 1, _MAX_TASKS)
            repartitioned = with_fan_out.filter("_fan_out IS NOT NULL").repartition(
                n_partitions
            )
            left = (
                with_fan_out.filter("_fan_out IS NULL")
                .unionByName(repartitioned)
                .drop("_fan_out")
            )
    return lookup_join(left, right, keys, "inner")


def linked_pairs(
    phone: DataFrame,
    interview: DataFrame,
    compat: bool = True,
    extra_cols: ColumnNames = (),
) -> DataFrame:
    """Return one row per linked pair, with the phone stratum and weight and the interview diabetes response.

    ``extra_cols`` selects additional columns from either survey. A column present in both is returned as
    ``phone_<name>`` and ``interview_<name>``.
    """
    extra_cols = [
        name for name in as_list(extra_cols) if name not in (*PHONE_ANSWERS, "dibev1")
    ]
    if unknown_cols := [
        name for name in extra_cols if name not in phone.columns + interview.columns
    ]:
        raise ValueError(f"Neither survey has the columns {unknown_cols}.")
    phone_cols, interview_cols = (
        [name for name in extra_cols if name in survey.columns]
        for survey in (phone, interview)
    )
    return _join_surveys(
        phone,
        [*PHONE_ANSWERS, *phone_cols],
        interview,
        ["dibev1", *interview_cols],
        compat,
    )


def linked_records(
    phone: DataFrame, interview: DataFrame, compat: bool = True
) -> DataFrame:
    """Return ``linked_pairs`` with all columns of both surveys, except the interview columns that define the stratum."""
    interview_cols = [
        name
        for name in interview.columns
        if name == "dibev1" or name not in INTERVIEW_ANSWERS + STRATUM
    ]
    return _join_surveys(phone, phone.columns, interview, interview_cols, compat)


def _join_surveys(
    phone: DataFrame,
    phone_cols: list[str],
    interview: DataFrame,
    interview_cols: list[str],
    compat: bool,
) -> DataFrame:
    phone_aliases = {
        name: f"phone_{name}" if name in interview_cols else name for name in phone_cols
    }
    interview_aliases = {
        name: f"interview_{name}" if name in phone_cols else name
        for name in interview_cols
    }
    phone_rows = require_columns(phone, PHONE_ANSWERS, "The phone survey").select(
        *quote_identifiers(phone_aliases)
    )
    harmonized = harmonize_survey(
        with_sql_columns(
            interview, _own=f"struct({', '.join(quote_identifiers(interview_aliases))})"
        ),
        compat,
    )
    interview_rows = harmonized.select(*STRATUM, "_own.*").withColumnsRenamed(
        interview_aliases
    )
    pairs = link_surveys(
        phone_rows.withColumnsRenamed(phone_aliases), interview_rows, STRATUM
    )
    return missing_to_null(
        pairs.select(
            *quote_identifiers([*phone_aliases.values(), *interview_aliases.values()])
        )
    )


def counted_pairs(
    phone: DataFrame, interview: DataFrame, compat: bool = True
) -> DataFrame:
    """Join each phone row to its stratum's distinct diabetes responses and their ``n_pairs``, keeping the output size linear."""
    response_counts = aggregate(
        harmonize_survey(interview, compat), [*STRATUM, "dibev1"], n_pairs="count(*)"
    )
    return lookup_join(
        missing_to_null(phone, "llcpwt"),
        drop_incomplete(response_counts, STRATUM),
        STRATUM,
        "inner",
    )


def stratum_counts(
    phone: DataFrame, interview: DataFrame, compat: bool = True, by: ColumnNames = ()
) -> DataFrame:
    """Aggregate both surveys to one row per stratum, treating NaN keys as NULL. Supports streaming DataFrames.

    ``n_phone`` and ``n_interview`` are row counts and ``n_cases`` counts interviews with diabetes. ``n_weighted``
    and ``weight`` are the count and sum of the positive phone weights. Linked rows must also match on ``by``.
    """
    keys = [*as_list(by), *STRATUM]

    def project_survey(survey: DataFrame, *measures: str) -> DataFrame:
        normalized = with_sql_columns(
            survey, **{key: f"double({observed(survey, key)})" for key in STRATUM}
        )
        return normalized.selectExpr(*keys, *measures)

    phone_rows = project_survey(
        require_columns(phone, PHONE_ANSWERS, "The phone survey"),
        f"{USABLE_WEIGHT} AS llcpwt",
    )
    interview_rows = project_survey(harmonize_survey(interview, compat), "is_diabetic")
    return aggregate(
        phone_rows.unionByName(interview_rows, allowMissingColumns=True),
        keys,
        n_phone="count_if(is_diabetic IS NULL)",
        n_interview="count(is_diabetic)",
        n_cases="count_if(is_diabetic = 1)",
        n_weighted="count(llcpwt)",
        weight="sum(llcpwt)",
    )


def sum_strata(phone: DataFrame, harmonized: DataFrame, count_col: str) -> DataFrame:
    """Compute ``stratum_counts``, without weights, from pre-aggregated rows with respondent counts in ``count_col``."""

    def project_survey(survey: DataFrame, *count_exprs: str) -> DataFrame:
        return survey.selectExpr(
            *(f"double({observed(survey, key)}) AS {key}" for key in STRATUM),
            *count_exprs,
        )

    quoted_count = quote_identifier(count_col)
    combined = project_survey(
        phone, f"{quoted_count} AS n_phone", "0L AS n_interview", "0L AS n_cases"
    ).union(
        project_survey(harmonized, "0L", quoted_count, f"{quoted_count} * is_diabetic")
    )
    return aggregate(
        combined,
        STRATUM,
        **{name: f"sum({name})" for name in ("n_phone", "n_interview", "n_cases")},
    )


def pair_count_expr(interview_count: str) -> str:
    """Build the SQL expression for a stratum's pair count, ``n_phone`` times ``interview_count``."""
    return f"CAST(CAST(n_phone AS DECIMAL(19, 0)) * {interview_count} AS {PAIR_COUNT_TYPE})"


def pair_total_exprs() -> dict[str, str]:
    """Build the ``n``, ``cases`` and ``prevalence`` aggregates over linked strata. Counts use ``PAIR_COUNT_TYPE``."""
    n = f"sum({pair_count_expr('n_interview')})"
    cases = f"sum({pair_count_expr('n_cases')})"
    return {"n": n, "cases": cases, "prevalence": f"double({cases}) / double({n})"}


def with_long_counts(report: DataFrame) -> DataFrame:
    """Cast a report's pair counts to bigint. Overflow fails the job regardless of ANSI mode."""
    error_expr = "raise_error('A pair count does not fit 64 bits; use the report with decimal counts.')"
    count_cols = [name for name, dtype in report.dtypes if dtype == PAIR_COUNT_TYPE]
    return with_sql_columns(
        report,
        **{
            name: f"if({name} > {2**63 - 1}, {error_expr}, bigint({name}))"
            for name in count_cols
        },
    )


def link_coverage(strata: DataFrame) -> DataFrame:
    """Report the row counts, link ``status`` and expected ``n_pairs`` for each stratum in ``stratum_counts``."""
    return strata.selectExpr(
        *STRATUM,
        "n_phone",
        "n_interview",
        f"""CASE WHEN NOT ({HAS_KEYS}) THEN 'missing_key' WHEN n_interview = 0 THEN 'phone_only'
                 WHEN n_phone = 0 THEN 'interview_only' ELSE 'linked' END AS status""",
        f"if({HAS_KEYS}, {pair_count_expr('n_interview')}, 0) AS n_pairs",
    )


def key_sensitivity(
    strata: DataFrame, key_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report matched rows, pair counts and prevalence when joining only on the keys of each named ``key_set``."""

    def composite_key_expr(keys: Sequence[str]) -> str:
        return f"array({', '.join(keys)})"

    count_cols = ["n_phone", "n_interview", "n_cases"]
    rekeyed = to_long(
        strata,
        {name: composite_key_expr(keys) for name, keys in key_sets.items()},
        count_cols,
        "key_set",
        "key",
    )
    key_counts = aggregate(
        rekeyed, ["key_set", "key"], **{name: f"sum({name})" for name in count_cols}
    )
    linked = key_counts.filter(
        "forall(key, code -> code IS NOT NULL) AND n_phone > 0 AND n_interview > 0"
    )
    report = aggregate(
        linked,
        "key_set",
        n_phone="sum(n_phone)",
        n_interview="sum(n_interview)",
        **pair_total_exprs(),
    )
    full_report = add_missing_labels(report, "key_set", list(key_sets))
    return with_sql_columns(
        full_report,
        **{
            name: f"nvl2(prevalence, {name}, 0)"
            for name in ("n_phone", "n_interview", "n", "cases")
        },
    )
