"""Sparse vectors, represented as parallel arrays of ascending positions and their weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_CELL = ",0"
# Matches any number of zero cells, in blocks of 16 where possible, followed by one more cell.
CELL_RUN_PATTERN = f"(?:{ZERO_CELL * 16}(?=,))*+(?:{ZERO_CELL}(?=,))*+,[^,]*+"


def _count_preceding_zeros(positions: Column) -> Column:
    prev_positions = F.slice(F.array_prepend(positions, -1), 1, F.size(positions))
    return F.zip_with(
        positions, prev_positions, lambda pos, prev_pos: pos - prev_pos - 1
    )


def _count_trailing_zeros(positions: Column, size: int) -> Column:
    return size - 1 - F.coalesce(F.array_max(positions), F.lit(-1))


def to_dense_array(
    positions: Column, weights: Column, size: int, zero: float = 0.0
) -> Column:
    """Convert a sparse vector to an array of length ``size``, filling gaps with ``zero``."""
    zero = F.lit(zero)
    runs = F.zip_with(
        _count_preceding_zeros(positions),
        weights,
        lambda n_zeros, weight: F.array_append(F.array_repeat(zero, n_zeros), weight),
    )
    return F.concat(
        F.flatten(runs), F.array_repeat(zero, _count_trailing_zeros(positions, size))
    )


def to_dense_csv(positions: Column, weights: Column, size: int) -> Column:
    """Serialize a sparse vector as the dense string ``,v0,v1,...`` at full precision.

    Zeros are emitted a run at a time, so only the stored entries need formatting.
    """
    zero = F.lit(ZERO_CELL)
    runs = F.zip_with(
        _count_preceding_zeros(positions),
        weights,
        lambda n_zeros, weight: F.concat(
            F.repeat(zero, n_zeros), F.lit(","), weight.cast("string")
        ),
    )
    return F.concat(
        F.array_join(runs, ""), F.repeat(zero, _count_trailing_zeros(positions, size))
    )


def parse_cell_runs(text: Column) -> Column:
    """Parse comma-prefixed cells into runs, each a count of leading ``zeros`` and one ``value``."""

    def parse_run(run: Column) -> Column:
        last_cell = F.substring_index(run, ",", -1)
        n_zeros = (F.octet_length(run) - F.octet_length(last_cell) - 1) / len(ZERO_CELL)
        return F.struct(
            n_zeros.cast("int").alias("zeros"),
            last_cell.try_cast("double").alias("value"),
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(CELL_RUN_PATTERN), 0), parse_run
    )


def count_cells(runs: Column) -> Column:
    """Count the cells in the output of ``parse_cell_runs``."""
    return F.aggregate(runs, F.lit(0), lambda acc, run: acc + run.zeros + 1)


def compute_cell_checksums(runs: Column, offset: Column) -> Column:
    """Return (n_values, n_nonzero, value_sum, position_sum), skipping the first ``offset`` cells."""

    def build_checksums(n_values, n_nonzero, value_sum, position_sum) -> Column:
        return F.struct(
            n_values.alias("n_values"),
            n_nonzero.alias("n_nonzero"),
            value_sum.alias("value_sum"),
            position_sum.alias("position_sum"),
        )

    def add_run(acc: Column, run: Column) -> Column:
        position = acc.n_values + run.zeros
        value = F.when(position >= 0, run.value).otherwise(0.0)
        return build_checksums(
            position + 1,
            acc.n_nonzero + presence(value),
            acc.value_sum + value,
            acc.position_sum + value * position,
        )

    return F.aggregate(
        runs, build_checksums(-offset, F.lit(0), F.lit(0.0), F.lit(0.0)), add_run
    )


def presence(weight: Column) -> Column:
    """Return 1 if the weight is positive, otherwise 0."""
    return F.when(weight > 0, 1).otherwise(0)
