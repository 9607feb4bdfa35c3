"""From raw trip files to three saved top lists: the command ``trip-rankings``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import format_tuple
from tallyline.operators import fleet
from tallyline.operators.trips import clean_trip_lines
from tallyline.sources.files import require_absent
from tallyline.sources.text import read_lines, write_in_order
from tallyline.sources.workspace import materialize


def save_trip_rankings(
    spark: SparkSession,
    input_path: str,
    output_paths: Sequence[str],
    k: int = fleet.DEFAULT_TOP_K,
) -> DataFrame:
    """Rank vehicles by driver count, drivers by earnings per minute and hours by surcharge per mile.

    Reads the input once. Each ranking is written, in that order, to its own new directory as a
    single file of ``(entity,measure)`` lines sorted by rank. Returns all three rankings.
    """
    paths_by_ranking = dict(zip(fleet.RANKINGS, output_paths, strict=True))
    require_absent(spark, *output_paths)
    trips = clean_trip_lines(read_lines(spark, input_path))
    rankings = materialize(
        fleet.rankings_from_sums(fleet.aggregate_ranking_sums(trips), k), "rankings"
    )
    for name, path in paths_by_ranking.items():
        ranking = rankings.filter(F.col("ranking") == name)
        if name == fleet.VEHICLE_DRIVERS:
            ranking = ranking.withColumn("measure", F.col("measure").cast("long"))
        write_in_order(ranking, format_tuple("entity", "measure"), "place", path)
    return rankings
