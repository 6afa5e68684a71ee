"""Multiple imputation by chained equations, pooled by Rubin's rules."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from stratafill.functions.draws import normal, random_bits, uniform
from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
    quote_identifiers,
)
from stratafill.models.design import (
    DEFAULT_LEVEL_TERMS,
    Categorical,
    Numeric,
    cross_products,
    describe_variables,
    collect_summary,
    missing_mask,
)
from stratafill.operators.reshape import literal_rows
from stratafill.session import materialize

_RIDGE = 1e-2
_POOLED_SCHEMA = """column_name string, level string, n bigint, n_missing bigint, observed_mean double,
    estimate double, standard_error double, within_variance double, between_variance double,
    missing_information double, dof double"""


class ChainedImputation:
    """Generate multiple imputations of a DataFrame by sampling each incomplete column given all the others.

    Numeric columns are sampled from a Bayesian linear regression and kept within their observed range;
    categorical columns are sampled from a linear discriminant model. Parameters are resampled for every
    imputation and sweep, so the variation between imputations reflects the uncertainty in the data. Missing
    values must already be NULL, and an all-NULL column stays NULL.

    Complete rows never change, so their cross-products are computed once. A sweep processes only the incomplete
    rows, for all imputations together: one aggregation fits every model, and one projection resamples the
    columns in turn.

    Only observed levels are sampled, and all are reported. Levels outside a column's ``level_terms`` most frequent
    are grouped into one rare class in the models; rows assigned to it get a rare level sampled by frequency.
    """

    def __init__(
        self,
        df: DataFrame,
        row_id: str,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        imputations: int = 5,
        sweeps: int = 5,
        seed: int = 42,
        level_terms: int = DEFAULT_LEVEL_TERMS,
    ) -> None:
        if imputations < 2:
            raise ValueError("Pooling needs at least two imputations.")
        self._df = df
        self._seed = seed
        self._imputations = range(1, imputations + 1)
        self._variables = describe_variables(df, numeric, categorical, level_terms)
        self._codes = [f"_code_{index}" for index in range(len(self._variables))]
        term_groups = [
            variable.terms(code) for variable, code in zip(self._variables, self._codes)
        ]
        self._terms = ["1D", *(term for group in term_groups for term in group)]
        offsets = list(accumulate(map(len, term_groups), initial=1))
        self._own_terms = [
            list(range(start, end)) for start, end in zip(offsets, offsets[1:])
        ]

        encoded_df = with_sql_columns(
            df,
            _mask=missing_mask(
                [quote_identifier(variable.name) for variable in self._variables]
            ),
            _luck=random_bits(seed, quote_identifier(row_id)),
            **{
                code: variable.encoded
                for code, variable in zip(self._codes, self._variables)
            },
        )
        self._complete = encoded_df.filter("_mask = 0")
        self._drawn = self._per_imputation(encoded_df.filter("_mask <> 0"))
        self._products = self._measure(
            self._drawn.unionByName(with_sql_columns(self._complete, imputation="0"))
        )
        rng = np.random.default_rng(seed)
        for _ in range(sweeps):
            self._drawn = materialize(self._redraw(rng))
            self._products |= self._measure(self._drawn)
        self._rare_draws = {
            variable.name: self._rare_level_draw(index, rng)
            for index, variable in enumerate(self._variables)
            if isinstance(variable, Categorical) and variable.has_rare
        }

    def completed(self) -> DataFrame:
        """Return one imputed copy of the data per ``imputation``, numbered from 1, with observed values unchanged."""
        combined_df = self._drawn.unionByName(self._per_imputation(self._complete))
        fill_exprs = {}
        for variable, code in zip(self._variables, self._codes):
            value = variable.decode(code) if variable.n_observed else "NULL"
            if self._is_whole(variable.name):
                value = f"CAST(rint({value}) AS {dict(self._df.dtypes)[variable.name]})"
            rare_level = self._rare_draws.get(variable.name, "NULL")
            fill_exprs[variable.name] = (
                f"coalesce({quote_identifier(variable.name)}, {value}, {rare_level})"
            )
        return with_sql_columns(combined_df, **fill_exprs).select(
            "imputation", *quote_identifiers(self._df.columns)
        )

    def pooled(self) -> DataFrame:
        """Return the pooled mean of each numeric column and proportion of each categorical ``level``.

        ``observed_mean`` excludes missing values. ``standard_error`` combines the within- and between-imputation
        variances, and ``missing_information`` is the fraction of the total variance due to missing data.
        """
        totals = [self._total(imputation) for imputation in self._imputations]
        n = int(totals[0][0, 0])
        rows = []
        for index, variable in enumerate(self._variables):
            if not variable.n_observed:
                rows.append((variable.name, None, n, n, *[None] * 7))
                continue
            if variable.name in self._rare_draws:
                rows += self._pooled_rare_levels(variable, n)
            levels = [None] if isinstance(variable, Numeric) else variable.levels
            for level, weights in zip(levels, self._quantities(index), strict=False):
                means = np.array([total[0] @ weights / n for total in totals])
                centred = [total - np.outer(total[0], total[0]) / n for total in totals]
                variances = np.array(
                    [
                        max(weights @ scatter @ weights, 0) / max(n - 1, 1)
                        for scatter in centred
                    ]
                )
                observed_mean = (
                    self._total(1, observing=index)[0] @ weights / variable.n_observed
                )
                rows.append(
                    (
                        variable.name,
                        level,
                        n,
                        n - variable.n_observed,
                        observed_mean,
                        *_pool_by_rubins_rules(means, variances / n, n),
                    )
                )
        return literal_rows(self._df.sparkSession, rows, _POOLED_SCHEMA)

    def _rare_level_draw(self, index: int, rng: np.random.Generator) -> str:
        """Build SQL that samples a rare level, using probabilities drawn from the posterior for each imputation."""
        variable = self._variables[index]
        rare_df = self._df.filter(f"{variable.encoded} = {len(variable.levels)}")
        counts_df = aggregate(
            rare_df.selectExpr(f"string({quote_identifier(variable.name)}) AS level"),
            "level",
            n="count(*)",
        )
        levels, counts = zip(*sorted(collect_summary(counts_df, "levels")), strict=True)
        bounds = literal(
            np.cumsum(rng.dirichlet(counts))[:-1] for _ in self._imputations
        )
        draw = uniform(self._seed, "_luck", str(index))
        return f"{literal(levels)}[size(filter(element_at({bounds}, imputation), bound -> bound < {draw}))]"

    def _pooled_rare_levels(self, variable: Categorical, n: int) -> list[tuple]:
        combined_df = self.completed().unionByName(
            with_sql_columns(self._df, imputation="0")
        )
        rare_df = combined_df.filter(f"{variable.encoded} = {len(variable.levels)}")
        counts_expr = f"array({', '.join(f'count_if(imputation = {imputation})' for imputation in (0, *self._imputations))})"
        pooled = []
        for level, (n_observed, *counts) in collect_summary(
            aggregate(rare_df, variable.name, _tallies=counts_expr), "levels"
        ):
            proportions = np.array(counts) / n
            estimates = _pool_by_rubins_rules(
                proportions, proportions * (1 - proportions) / max(n - 1, 1), n
            )
            pooled.append(
                (
                    variable.name,
                    level,
                    n,
                    variable.n_missing,
                    n_observed / variable.n_observed,
                    *estimates,
                )
            )
        return pooled

    def _per_imputation(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(df, imputation=f"explode({literal(self._imputations)})")

    def _is_whole(self, name: str) -> bool:
        return isinstance(self._df.schema[name].dataType, IntegralType)

    def _measure(self, df: DataFrame) -> dict[tuple, np.ndarray]:
        return cross_products(df, self._terms, ["imputation", "_mask"])

    def _total(self, imputation: int, observing: int | None = None) -> np.ndarray:
        """Sum one imputation's cross-products, optionally only over rows where variable ``observing`` is observed."""
        exclude_mask = 0 if observing is None else 1 << observing
        matrices = [
            matrix
            for (imputation_id, mask), matrix in sorted(self._products.items())
            if imputation_id in (0, imputation) and not mask & exclude_mask
        ]
        return sum(matrices, np.zeros((len(self._terms), len(self._terms))))

    def _quantities(self, index: int) -> np.ndarray:
        """Return the term weights that reconstruct a numeric variable's value or each class indicator."""
        variable = self._variables[index]
        identity = np.eye(len(self._terms))
        term_basis = identity[self._own_terms[index]]
        if isinstance(variable, Numeric):
            return np.array(
                [variable.mean * identity[0] + variable.scale * term_basis[0]]
            )
        return np.array([identity[0] - term_basis.sum(axis=0), *term_basis])

    def _redraw(self, rng: np.random.Generator) -> DataFrame:
        df = with_sql_columns(self._drawn, _luck="xxhash64(_luck, imputation)")
        for index, (variable, code, target_indices) in enumerate(
            zip(self._variables, self._codes, self._own_terms)
        ):
            if variable.n_observed:
                predictors = [
                    term
                    for term in range(len(self._terms))
                    if term not in target_indices
                ]
                totals = [
                    self._total(imputation, observing=index)
                    for imputation in self._imputations
                ]
                draw = (
                    self._numeric_draw
                    if isinstance(variable, Numeric)
                    else self._level_draw
                )
                value = draw(index, predictors, totals, rng)
                df = with_sql_columns(
                    df, **{code: f"if(getbit(_mask, {index}) = 1, {value}, {code})"}
                )
        return df

    def _numeric_draw(
        self,
        index: int,
        predictors: list[int],
        totals: list[np.ndarray],
        rng: np.random.Generator,
    ) -> str:
        variable, (target,) = self._variables[index], self._own_terms[index]
        models = np.array(
            [_draw_regression(total, predictors, target, rng) for total in totals]
        )
        terms = [
            *(self._terms[term] for term in predictors),
            normal(self._seed, "_luck", str(index)),
        ]
        value = variable.decode(_linear_predictor_by_imputation(terms, models))
        # Reflect out-of-range samples back into the observed range; clipping would concentrate them at the bounds.
        width = variable.greatest - variable.least
        offset_from_max = f"abs(pmod({value} - {literal(variable.least)}, {literal(2 * width)}) - {literal(width)})"
        reflected = (
            f"({literal(variable.greatest)} - {offset_from_max if width else 0})"
        )
        return variable.standardize(
            f"rint({reflected})" if self._is_whole(variable.name) else reflected
        )

    def _level_draw(
        self,
        index: int,
        predictors: list[int],
        totals: list[np.ndarray],
        rng: np.random.Generator,
    ) -> str:
        """Build SQL that samples a class from the softmax of its scores using the Gumbel-max trick."""
        indicators = self._quantities(index)
        models = np.array(
            [_draw_discriminant(total, predictors, indicators, rng) for total in totals]
        )
        entries = []
        for level in range(len(indicators)):
            score = _linear_predictor_by_imputation(
                [self._terms[term] for term in predictors], models[:, level]
            )
            noise = f"ln(-ln({uniform(self._seed, '_luck', str(index), str(level))}))"
            entries.append(
                f"named_struct('score', {score} - {noise}, 'level', {level})"
            )
        return f"array_max(array({', '.join(entries)})).level"


def _linear_predictor_by_imputation(terms: Sequence[str], models: np.ndarray) -> str:
    """Build SQL for a linear predictor, where ``models`` holds one row of coefficients per imputation."""
    products = f"zip_with(array({', '.join(terms)}), element_at({literal(models)}, imputation), (x, beta) -> x * beta)"
    return f"aggregate({products}, 0D, (total, product) -> total + product)"


def _draw_regression(
    gram: np.ndarray, predictors: list[int], target: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a posterior sample of the regression coefficients, followed by the residual standard deviation."""
    precision = gram[np.ix_(predictors, predictors)] + _RIDGE * np.eye(len(predictors))
    beta = np.linalg.solve(precision, gram[predictors, target])
    rss = max(gram[target, target] - beta @ gram[predictors, target], 0.0)
    residual_std = np.sqrt(rss / rng.chisquare(max(gram[0, 0] - len(predictors), 1)))
    noise = np.linalg.solve(
        np.linalg.cholesky(precision).T, rng.standard_normal(len(predictors))
    )
    return np.append(beta + residual_std * noise, residual_std)


def _draw_discriminant(
    gram: np.ndarray,
    predictors: list[int],
    indicators: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return discriminant coefficients per class, with class proportions and means sampled from their posterior."""
    features = predictors[1:]
    # Add one pseudo-observation at the overall mean so that rarely observed levels stay well defined.
    class_counts = indicators @ gram[:, 0] + 1
    means = indicators @ gram[:, features] / class_counts[:, None]
    scatter = gram[np.ix_(features, features)] - means.T * class_counts @ means
    within_cov = (scatter + np.eye(len(features))) / class_counts.sum()
    means += (
        rng.standard_normal(means.shape)
        @ np.linalg.cholesky(within_cov).T
        / np.sqrt(class_counts)[:, None]
    )
    slopes = np.linalg.solve(within_cov, means.T).T
    return np.column_stack(
        [np.log(rng.dirichlet(class_counts)) - (slopes * means).sum(axis=1) / 2, slopes]
    )


def _pool_by_rubins_rules(
    estimates: np.ndarray, variances: np.ndarray, n: int
) -> tuple[float, ...]:
    """Pool one quantity across imputations, using the degrees of freedom of Barnard and Rubin (1999)."""
    n_imputations = len(estimates)
    within_var = variances.mean()
    between_var = estimates.var(ddof=1)
    total_var = within_var + (1 + 1 / n_imputations) * between_var
    missing_information = 1 - within_var / total_var if total_var > 0 else 0.0
    observed_dof = n / (n + 2) * (n - 1) * (1 - missing_information)
    dof = observed_dof / (
        1 + observed_dof * missing_information**2 / (n_imputations - 1)
    )
    return (
        estimates.mean(),
        np.sqrt(total_var),
        within_var,
        between_var,
        missing_information,
        dof,
    )
