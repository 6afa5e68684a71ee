"""SQL expressions for deterministic random draws that depend only on a seed and a row key.

``rand(seed)`` depends on partitioning, so it can change on any retry after a shuffle. A hash does not.
Each ``keys`` argument is a SQL expression.
"""

from __future__ import annotations

_UNIFORM_BITS = 52
# For a mean of 1 or more the acceptance rate exceeds 40%, so all attempts fail with probability below 1e-20.
_POISSON_ATTEMPTS = 96


def random_bits(seed: int, *keys: str) -> str:
    """Return SQL for a pseudo-random 64-bit integer."""
    # xxhash64 skips NULLs, so (NULL, 1) and (1, NULL) would collide without the isnull flags.
    hash_inputs = [f"{key}, isnull({key})" for key in keys]
    return f"xxhash64({', '.join([f'bigint({int(seed)})', *hash_inputs])})"


def uniform(seed: int, *keys: str) -> str:
    """Return SQL for a uniform draw from the open interval (0, 1)."""
    bits = f"shiftrightunsigned({random_bits(seed, *keys)}, {64 - _UNIFORM_BITS})"
    return f"(({bits} + 0.5D) / {2**_UNIFORM_BITS}D)"


def normal(seed: int, *keys: str) -> str:
    """Return SQL for a standard normal draw using the Box-Muller transform."""
    radius = uniform(seed, *keys, "1")
    angle = uniform(seed, *keys, "2")
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def poisson(mean: str, seed: int, *keys: str) -> str:
    """Return SQL for an exact Poisson draw with any mean, using the ratio-of-uniforms method (Stadlober, 1990)."""
    rate = f"double({mean})"
    u, v = (uniform(seed, *keys, "_attempt", salt) for salt in "12")
    width = f"(2 * sqrt(2 * ({rate} + 0.5D) / e()) + 3 - 2 * sqrt(3 / e()))"
    proposal = f"floor({rate} + 0.5D + {width} * ({v} - 0.5D) / {u})"
    is_accepted = f"2 * ln({u}) <= {_poisson_log_pmf('_draw', rate)} - {_poisson_log_pmf(f'floor({rate})', rate)}"
    attempt = f"transform(array({proposal}), _draw -> if(_draw >= 0 AND {is_accepted}, _draw, NULL))[0]"
    first_accepted = f"(_found, _attempt) -> coalesce(_found, {attempt})"
    return f"if({rate} = 0, 0L, aggregate(sequence(1, {_POISSON_ATTEMPTS}), bigint(NULL), {first_accepted}))"


def _poisson_log_pmf(count: str, rate: str) -> str:
    """Return SQL for the Poisson log-PMF, up to a constant, in a form that is numerically stable for large means.

    The factorial uses Stirling's series with the argument shifted up by eight, where three terms give ten digits.
    """
    z = f"({count} + 9D)"
    rising_factorial = " * ".join(f"({count} + {offset}D)" for offset in range(1, 9))
    series = f"(1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5)))"
    return f"(ln({rising_factorial}) - ({z} - 0.5D) * log1p(({z} - {rate}) / {rate}) + ({z} - {rate}) - {series})"
