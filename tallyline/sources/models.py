"""Linear fare model storage: a directory with one two-line text file, slope then intercept."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fitting import Line
from tallyline.sources.text import read_lines, write_lines

MISSING = "null"


def save_line(spark: SparkSession, model: Line, path: str) -> None:
    """Save a linear model's coefficients at full precision to a new directory."""
    text = "\n".join(
        MISSING if value is None else repr(float(value)) for value in model
    )
    write_lines(spark.range(1, numPartitions=1), F.lit(text), path)


def load_line(spark: SparkSession, path: str) -> Line:
    """Load a linear model. Its coefficients may span two part files, read in file name order."""
    lines = read_lines(spark, path).select(
        F.input_file_name().alias("file"),
        F.monotonically_increasing_id().alias("order"),
        "line",
    )
    raw_values = [row.line.strip() for row in lines.orderBy("file", "order").take(3)]
    if len(raw_values) != 2:
        raise ValueError(f"expected two lines, a slope and an intercept, in {path}")
    return Line(*(None if value == MISSING else float(value) for value in raw_values))
