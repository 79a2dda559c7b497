"""District prediction from a home's coordinates.

The model is a lookup table of the most common district among the training homes in each cell of
several overlapping grids. Prediction is a weighted vote over the cells containing a point, with
higher weights for smaller, purer cells. This approximates k-nearest neighbours, but training is one
aggregation and prediction takes a fixed number of lookups per home, regardless of density.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, struct

from lotline.analytics.places import located_homes
from lotline.operators.columns import all_not_null
from lotline.operators.joins import lookup_join

# Each grid is (cell size in degrees, offset in cells). The last covers the whole Earth with one
# cell, as a fallback so that every point gets a prediction.
_GRIDS = (
    *(
        (2.0**power, offset)
        for power in (-7, -6, -5, -3, -1, 1)
        for offset in (0.0, 0.5)
    ),
    (1024.0, 0.5),
)
_CELL_KEYS = ("grid", "cell_row", "cell_col")


def get_homes_with_districts(history: DataFrame) -> DataFrame:
    """Return the latest row of each home that has both a district and valid coordinates."""
    homes = located_homes(history).filter(all_not_null("district"))
    return homes.select(
        "property_id", "snapshot_date", "district", "latitude", "longitude"
    )


def fit_district_map(homes: DataFrame) -> DataFrame:
    """Compute the most common district and its vote weight for each non-empty grid cell."""
    cell_sizes = lit([cell_size for cell_size, _ in _GRIDS])
    # Smooth by adding 1 to the denominator so that single-home cells are not overconfident.
    purity = F.max("count") / (F.sum("count") + 1)
    return (
        homes.select("district", _explode_grid_cells())
        .groupBy(*_CELL_KEYS, "district")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(
            F.max(struct("count", "district"))["district"].alias("vote"),
            (purity / get(cell_sizes, col("grid"))).alias("weight"),
        )
    )


def predict_districts(district_map: DataFrame, homes: DataFrame) -> DataFrame:
    """Add ``predicted_district`` to homes with unique IDs. It is null only if the map is empty."""
    home_cells = homes.select("property_id", _explode_grid_cells())
    votes = lookup_join(
        home_cells, district_map, _CELL_KEYS, "inner", spread_by=["property_id"]
    )
    # Decimal sums are order-independent, so identical coordinates get identical predictions.
    total_weight = F.sum(col("weight").cast("decimal(18,12)"))
    predictions = (
        votes.repartition("property_id")
        .groupBy("property_id", "vote")
        .agg(total_weight.alias("support"))
        .groupBy("property_id")
        .agg(F.max(struct("support", "vote"))["vote"].alias("predicted_district"))
    )
    return homes.join(predictions, "property_id", "left")


def _explode_grid_cells() -> Column:
    cell_exprs = (
        f"struct({grid_id} AS grid, floor(latitude / {cell_size}D + {offset}D) AS cell_row, "
        f"floor(longitude / {cell_size}D + {offset}D) AS cell_col)"
        for grid_id, (cell_size, offset) in enumerate(_GRIDS)
    )
    return expr(f"inline(array({', '.join(cell_exprs)}))")
