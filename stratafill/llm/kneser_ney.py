"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1999), stored as a Spark DataFrame.

The model is byte-level, so it covers all languages and has no out-of-vocabulary words. Each n-gram of up to seven
bytes is packed into a long, with the last symbol in the least significant byte. The model is never collected to the
driver: n-grams are scored by joining against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafill.functions.expressions import aggregate, with_sql_columns, literal
from stratafill.session import materialize

N_SYMBOLS = 256
MAX_ORDER = 7

# Discounts for n-gram counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Levels up to this order are small enough to broadcast: at most 256 contexts with 256 next symbols each.
_BROADCAST_ORDER = 2


def modified_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts ``n1`` to ``n4``."""
    if not all((n1, n2, n3, n4)):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """A trained Kneser-Ney language model.

    Attributes:
        order: The maximum n-gram length.
        contexts: One row per ``level`` (n-gram order, starting at 1) and ``context``. ``shares`` maps each next
            symbol to its discounted probability, and ``leftover`` is the backoff weight for the next lower order.
    """

    order: int
    contexts: DataFrame

    @classmethod
    def train(cls, counts: DataFrame, order: int) -> KneserNey:
        """Estimate the model from partial counts ``n`` of each ``gram`` of ``order`` symbols."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}.")
        top_order_counts = materialize(aggregate(counts, "gram", n="sum(n)"))
        # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
        lower_levels = F.explode(F.lit(list(range(1, order))).cast("array<int>")).alias(
            "level"
        )
        left_extensions = with_sql_columns(
            top_order_counts.select("gram", lower_levels),
            gram=_newest("gram", "level + 1"),
        ).distinct()
        continuation_counts = aggregate(
            with_sql_columns(left_extensions, gram=_newest("gram", "level")),
            ["level", "gram"],
            n="count(*)",
        )
        ngrams = materialize(
            continuation_counts.unionByName(
                with_sql_columns(top_order_counts, level=str(order))
            )
        )

        counts_of_counts = aggregate(
            ngrams,
            "level",
            **{f"n{count}": f"count_if(n = {count})" for count in range(1, 5)},
        )
        discounts_by_level = {
            level: modified_discounts(*level_counts)
            for level, *level_counts in counts_of_counts.collect()
        }
        discounts = literal(
            discounts_by_level.get(level, _FALLBACK_DISCOUNTS)
            for level in range(1, order + 1)
        )
        with_discounts = with_sql_columns(
            ngrams,
            context="gram >> 8",
            discount=f"{discounts}[level - 1][int(least(n, 3)) - 1]",
        )
        contexts = aggregate(
            with_discounts,
            ["level", "context"],
            total="sum(n)",
            leftover="sum(discount) / sum(n)",
            kept="map_from_entries(collect_list(struct(smallint(gram & 255), n - discount)))",
        )
        normalized = with_sql_columns(
            contexts, shares="transform_values(kept, (symbol, n) -> n / total)"
        )
        return cls(order, materialize(normalized.drop("total", "kept")))

    def with_probability(self, ngrams: DataFrame) -> DataFrame:
        """Add the ``probability`` of the last symbol of each ``gram`` given its context, using one join per level.

        Unseen contexts back off to the lower-order probability unchanged.
        """
        scored = with_sql_columns(ngrams, probability=f"1D / {N_SYMBOLS}")
        for level in range(1, self.order + 1):
            level_contexts = self.contexts.filter(F.col("level") == level).drop("level")
            keyed = with_sql_columns(
                scored, context=f"{_newest('gram', str(level))} >> 8"
            )
            joined = keyed.join(
                (
                    F.broadcast(level_contexts)
                    if level <= _BROADCAST_ORDER
                    else level_contexts
                ),
                "context",
                "left",
            )
            discounted_prob = (
                "coalesce(try_element_at(shares, smallint(gram & 255)), 0)"
            )
            scored = with_sql_columns(
                joined,
                probability=f"{discounted_prob} + coalesce(leftover, 1) * probability",
            )
            scored = scored.drop("context", "shares", "leftover")
        return scored


def _newest(ngram_expr: str, n_symbols: str) -> str:
    return f"({ngram_expr} & (shiftleft(1L, 8 * ({n_symbols})) - 1))"
