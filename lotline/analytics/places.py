"""Geospatial analytics: nearby comparables, listing hotspots and duplicate property detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    struct,
    when,
)

from lotline.functions.geo import to_cartesian, has_valid_coordinates
from lotline.functions.text import fold_case_and_spaces
from lotline.operators.columns import all_not_null
from lotline.operators.components import connected_components
from lotline.operators.joins import lookup_join
from lotline.operators.neighbours import find_nearest_neighbours
from lotline.plans.snapshots import has_status, latest_rows
from lotline.schemas import FOR_SALE, SOLD
from lotline.sources.scratch import ScratchDir

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to cover every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def located_homes(history: DataFrame) -> DataFrame:
    """Return each property's latest row, provided it has valid coordinates."""
    return latest_rows(history).filter(
        has_valid_coordinates(F.col("latitude"), F.col("longitude"))
    )


def nearby_comparables(
    history: DataFrame, scratch: ScratchDir, k: int = 5, max_distance_m: int = 1000
) -> DataFrame:
    """Find the ``k`` nearest sold homes of the same type for each home for sale, with both prices."""
    homes = scratch.save(
        located_homes(history)
        .filter(
            has_status(FOR_SALE, SOLD)
            & all_not_null("property_type")
            & (F.col("price") > 0)
        )
        .select(
            F.col("property_id").alias("id"),
            F.col("property_type").alias("kind"),
            to_cartesian(F.col("latitude"), F.col("longitude")).alias("position"),
            "price",
            has_status(SOLD).alias("sold"),
        )
    )
    for_sale = homes.filter("NOT sold")
    sold = homes.filter("sold")
    return find_nearest_neighbours(for_sale, sold, k, max_distance_m, scratch).select(
        F.col("subject.id").alias("property_id"),
        F.col("rank").alias("comparable_rank"),
        F.col("neighbour.id").alias("comparable_id"),
        "distance_m",
        "subject.price",
        F.col("neighbour.price").alias("comparable_price"),
    )


def find_listing_hotspots(
    history: DataFrame,
    scratch: ScratchDir,
    cells_per_degree: int = 100,
    dense_from: int = 5,
) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots and return one row per dense cell.

    Each hotspot is identified by its minimum cell.
    """
    cell = _make_grid_cell(
        *(floor(F.col(axis) * cells_per_degree) for axis in ("latitude", "longitude"))
    )
    dense_cells = scratch.save(
        located_homes(history)
        .groupBy(cell.alias("node"))
        .agg(count("*").alias("properties"))
        .filter(F.col("properties") >= dense_from)
    )
    row = F.col("node.cell_row")
    col = F.col("node.cell_col")
    neighbours = array(
        *(
            _make_grid_cell(row + d_row, col + d_col)
            for d_row, d_col in _FORWARD_NEIGHBOUR_OFFSETS
        )
    )
    edges = dense_cells.select(
        F.col("node").alias("source"), explode(neighbours).alias("target")
    ).join(dense_cells.select(F.col("node").alias("target")), "target", "left_semi")
    components = connected_components(edges, scratch)

    labelled = dense_cells.join(components, "node", "left")
    cells = labelled.withColumn("component", coalesce("component", "node"))
    hotspots = cells.groupBy("component").agg(
        F.min("node")["cell_row"].alias("hotspot_row"),
        F.min("node")["cell_col"].alias("hotspot_col"),
        count("*").alias("hotspot_cells"),
        F.sum("properties").alias("hotspot_properties"),
    )
    enriched_cells = lookup_join(cells, hotspots, ["component"])
    return enriched_cells.select("node.*", "properties", *hotspots.columns[1:])


def duplicate_property_groups(history: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each property id with the minimum id and size of its duplicate group.

    Ids match, directly or transitively, if they ever shared a numbered street address and zip code,
    or coordinates and living area. Ids that share a match key are linked to that key's minimum id
    rather than pairwise.
    """
    rows_with_id = history.filter(all_not_null("property_id"))
    match_keys = scratch.save(_build_match_keys(rows_with_id))
    shared_keys = (
        match_keys.groupBy("place")
        .agg(F.min("property_id").alias("target"), count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(match_keys, shared_keys, ["place"], "inner")
    components = connected_components(
        edges.withColumnRenamed("property_id", "source"), scratch
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    group_members = lookup_join(components, groups, ["component"])
    return (
        rows_with_id.select("property_id")
        .distinct()
        .join(
            group_members.withColumnRenamed("node", "property_id"),
            "property_id",
            "left",
        )
        .select(
            "property_id",
            coalesce("group_id", "property_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _make_grid_cell(row: Column, col: Column) -> Column:
    return struct(row.cast("int").alias("cell_row"), col.cast("int").alias("cell_col"))


def _build_match_keys(history: DataFrame) -> DataFrame:
    """Build the distinct address and coordinate match keys for each property id, as strings."""
    geo_key_columns = ("latitude", "longitude", "living_area")
    street = fold_case_and_spaces("street_address")
    # Length-prefix the zip code so the key is unambiguous whatever characters it contains.
    address_key = concat(
        length("zip_code").cast("string"), lit(":"), "zip_code", street
    )
    has_geo_key = expr(" AND ".join(f"{name} != 0" for name in geo_key_columns))
    match_keys = array(
        when(street.rlike(r"\A[0-9]"), address_key),
        when(has_geo_key, concat_ws("/", *geo_key_columns)),
    )
    return (
        history.select("property_id", "street_address", "zip_code", *geo_key_columns)
        .distinct()
        .select("property_id", explode(match_keys).alias("place"))
        .filter(all_not_null("place"))
        .distinct()
    )
