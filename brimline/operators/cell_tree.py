"""An adaptive spatial grid index, stored as DataFrames and queried with joins.

A uniform grid join compares all pairs in neighbouring cells, which is quadratic in a dense
market. This index aggregates points that share a position and subdivides any cell that is still
too dense, storing the bounding box and total weights of each sub-cell. A range query joins to one
level of boxes at a time, resolves every box that lies entirely inside or outside its radius, and
compares individual positions only in the remaining leaf cells. Each join key therefore matches at
most about ``leaf_size`` rows, regardless of spatial skew.

Positions are the columns ``x``, ``y`` and ``z``, and distances are Euclidean.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from brimline.operators.frames import materialize, materialize_with_metrics, union_all
from brimline.operators.lookup import Lookup, estimate_total_bytes
from brimline.session import run_concurrently

AXES = ("x", "y", "z")
# Number of subdivisions per axis when a dense cell is split.
SPLIT_FACTOR = 4

_LEVELS_PER_PASS = 6
_CELL_BYTES = 56
# At this depth the cell size approaches coordinate precision, so cells are not split further.
_MAX_LEVEL = 24


def _norm_sql(side: str) -> str:
    """Return SQL for a Euclidean norm, given a template for the component along axis ``{a}``."""
    return (
        "sqrt("
        + " + ".join(f"({side}) * ({side})".format(a=axis) for axis in AXES)
        + ")"
    )


# Distances from a query to a position and to the nearest and farthest points of a box. All three
# round the same way, so a box's distance bounds hold exactly for the positions inside it.
_POSITION_DISTANCE_SQL = _norm_sql("at_{a} - {a}")
_MIN_BOX_DISTANCE_SQL = _norm_sql("greatest(low_{a} - {a}, {a} - high_{a}, 0d)")
_MAX_BOX_DISTANCE_SQL = _norm_sql("greatest({a} - low_{a}, high_{a} - {a})")


@dataclass(frozen=True)
class Grid:
    """A hierarchical grid anchored at ``origin``, with level-0 cubes of edge length ``side``."""

    side: float
    origin: tuple[float, ...] = (0.0, 0.0, 0.0)

    def step(self, axis: str, level: str = "0", shift: float = 0.0) -> str:
        """Return SQL for the shifted position's cell index along ``axis`` at ``level``."""
        start = self.origin[AXES.index(axis)] - shift
        return f"floor(({axis} - {start!r}d) / ({self.side!r}d / pow({SPLIT_FACTOR}, {level})))"

    def cell(self, level: str) -> Column:
        """Return the key of the cell containing the position at ``level``."""
        return _cell_key(level, [self.step(axis, level) for axis in AXES])


@dataclass(frozen=True)
class CellTree:
    """A spatial index with per-level ``boxes`` for dense cells and ``positions`` for leaf cells.

    Both have a location (``at_x`` to ``at_z``), a ``points`` count and the sum of each weight.
    A box also has bounds (``low_x`` to ``high_z``) and the key of its ``child`` cell.
    """

    grid: Grid
    boxes: Sequence[Lookup]
    positions: Lookup

    @classmethod
    def build(
        cls,
        points: DataFrame,
        *,
        leaf_size: int,
        side: float | None = None,
        weights: Mapping[str, Column] | None = None,
        by: Sequence[str] = (),
    ) -> CellTree:
        """Index ``points`` separately for each ``by`` group.

        If ``side`` is omitted, level 0 is a single cell enclosing all points.
        """
        weight_exprs = {"points": lit(1), **(weights or {})}
        aggregated_df = points.groupBy(*by, *AXES).agg(
            *[F.sum(w).alias(name) for name, w in weight_exprs.items()]
        )
        sites, metrics = materialize_with_metrics(
            aggregated_df,
            size=count("*"),
            size_bytes=estimate_total_bytes(aggregated_df) + _CELL_BYTES * count("*"),
            corner=expr("array(min(x), min(y), min(z))"),
            span=expr("greatest(max(x) - min(x), max(y) - min(y), max(z) - min(z))"),
        )
        if side or not metrics["size"]:
            grid = Grid(side or 1.0)
        else:
            grid = Grid((metrics["span"] or 1.0) * 1.001, tuple(metrics["corner"]))

        # Skip the per-cell counts when there are too few positions for any cell to be dense.
        dense_cells_df, depth = None, 0
        if metrics["size"] > leaf_size:
            dense_cells_df, depth = _find_dense_cells(sites, grid, by, leaf_size)
        if not depth:
            positions_df = _positions(
                sites.withColumn("cell", grid.cell("0")), by, weight_exprs
            )
            return cls(
                grid,
                [],
                Lookup.of_stored(positions_df, metrics["size_bytes"], *by, "cell"),
            )

        assigned_df = _assign_sites_to_cells(
            sites, grid, Lookup.of(dense_cells_df, *by, "cell"), depth
        )
        boxes, positions = run_concurrently(
            points.sparkSession,
            lambda: _build_box_lookup(assigned_df.where("crowded"), by, weight_exprs),
            lambda: Lookup.of(
                _positions(assigned_df.where("NOT crowded"), by, weight_exprs),
                *by,
                "cell",
            ),
        )
        return cls(
            grid,
            [boxes.where(f"cell.level = {level}") for level in range(depth)],
            positions,
        )

    def sum_within(
        self,
        queries: DataFrame,
        key: str,
        sums: Mapping[str, tuple[str, float]],
        part: Column | None = None,
    ) -> DataFrame:
        """Sum weights within range of each query. ``sums`` maps output names to (weight, radius).

        ``part`` groups the sums by a location expression that must be constant within each box.
        The result then has one row per query and ``part`` in range, and possibly an extra row per
        query with a null ``part``.
        """
        radii = sorted({radius for _, radius in sums.values()})
        crosses_radius = " OR ".join(
            f"(gap <= {r!r}d AND distance > {r!r}d)" for r in radii
        )
        should_descend = f"child IS NOT NULL AND ({crosses_radius})"
        # Carry leaf cells forward, descend into boxes that straddle a radius, and resolve the rest.
        traversal_exprs = {
            "cell": expr(
                f"CASE WHEN child IS NULL THEN cell WHEN {should_descend} THEN child END"
            ),
            "distance": expr(f"if({should_descend}, NULL, distance)"),
        }
        agg_exprs = [
            expr(f"sum(_{name} + if(distance <= {radius!r}d, {weight}, 0)) AS _{name}")
            for name, (weight, radius) in sums.items()
        ]
        part_cols = []
        if part is not None:
            part_cols = [
                coalesce("part", when(col("distance") <= radii[-1], part)).alias("part")
            ]

        # Each query has one row per unresolved cell. Rows with a null cell hold its running totals.
        frontier_df = self._cells_in_reach(queries.select(key, *AXES), radii[-1])
        frontier_df = frontier_df.selectExpr(
            "*", "NULL AS part", *[f"0L AS _{name}" for name in sums]
        )
        for boxes in self.boxes:
            frontier_df = (
                _descend(frontier_df, boxes)
                .selectExpr(
                    "*",
                    f"{_MIN_BOX_DISTANCE_SQL} AS gap",
                    f"{_MAX_BOX_DISTANCE_SQL} AS distance",
                )
                .withColumns(traversal_exprs)
                .groupBy(key, *AXES, "cell", *part_cols)
                .agg(*agg_exprs)
            )
        return (
            _descend(
                frontier_df,
                self.positions,
                expr(f"{_POSITION_DISTANCE_SQL} <= {radii[-1]!r}d"),
            )
            .withColumn("distance", expr(_POSITION_DISTANCE_SQL))
            .groupBy(key, *part_cols)
            .agg(*agg_exprs)
            .withColumnsRenamed({f"_{name}": name for name in sums})
        )

    def _cells_in_reach(self, queries: DataFrame, radius: float) -> DataFrame:
        """Return one row per query and level-0 cell that intersects its search bounding box."""
        padded_radius = radius * (1 + 1e-9) + 1e-9
        probes_df = queries
        index_cols = [f"step_{axis}" for axis in AXES]
        for axis, index_col in zip(AXES, index_cols):
            first = self.grid.step(axis, shift=-padded_radius)
            last = self.grid.step(axis, shift=padded_radius)
            probes_df = probes_df.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS {index_col}"
            )
        return probes_df.select(
            *queries.columns, _cell_key("0", index_cols).alias("cell")
        )


def _descend(
    df: DataFrame, lookup: Lookup, condition: Column | None = None
) -> DataFrame:
    # A shuffled lookup reads its input twice, so materialize it to avoid recomputing prior levels.
    return lookup.join(
        df if lookup.fits_broadcast else materialize(df), condition=condition
    )


def _find_dense_cells(
    sites: DataFrame, grid: Grid, by: Sequence[str], leaf_size: int
) -> tuple[DataFrame, int]:
    """Return the cells with more than ``leaf_size`` positions and the first level with none."""
    dense_dfs, depth = [], 0
    for start_level in range(0, _MAX_LEVEL, _LEVELS_PER_PASS):
        dense_df, metrics = materialize_with_metrics(
            _explode_levels(sites, start_level, start_level + _LEVELS_PER_PASS - 1)
            .groupBy(*by, grid.cell("level").alias("cell"))
            .count()
            .where(col("count") > leaf_size),
            depth=expr("max(cell.level) + 1"),
        )
        dense_dfs.append(dense_df)
        depth = metrics["depth"] or depth
        if depth < start_level + _LEVELS_PER_PASS:
            break
    return union_all(dense_dfs), depth


def _assign_sites_to_cells(
    sites: DataFrame, grid: Grid, dense_cells: Lookup, depth: int
) -> DataFrame:
    """Emit each position once per dense cell containing it and once for its leaf cell."""
    levels = {"parent": "level - 1", "cell": "level", "child": "level + 1"}
    cell_exprs = {name: grid.cell(level) for name, level in levels.items()}
    assigned_df = _explode_levels(sites, 0, depth).withColumns(cell_exprs)
    assigned_df = dense_cells.mark(
        assigned_df, "opened", on=[*dense_cells.keys[:-1], "parent"]
    )
    return dense_cells.mark(assigned_df.where("level = 0 OR opened"), "crowded")


def _positions(
    assigned_df: DataFrame, by: Sequence[str], weights: Iterable[str]
) -> DataFrame:
    coordinate_exprs = [f"{axis} AS at_{axis}" for axis in AXES]
    return assigned_df.selectExpr(*by, "cell", *coordinate_exprs, *weights)


def _build_box_lookup(
    assigned_df: DataFrame, by: Sequence[str], weights: Iterable[str]
) -> Lookup:
    agg_funcs = {"low": "min", "high": "max", "at": "first"}
    agg_exprs = [
        f"{func}({axis}) AS {prefix}_{axis}"
        for prefix, func in agg_funcs.items()
        for axis in AXES
    ]
    agg_exprs += [f"sum({name}) AS {name}" for name in weights]
    return Lookup.of(
        assigned_df.groupBy(*by, "cell", "child").agg(*map(expr, agg_exprs)),
        *by,
        "cell",
    )


def _explode_levels(sites: DataFrame, min_level: int, max_level: int) -> DataFrame:
    return sites.selectExpr(
        "*", f"explode(sequence({min_level}, {max_level})) AS level"
    )


def _cell_key(level: str, indices: Sequence[str]) -> Column:
    fields = ", ".join(f"{index} AS {axis}" for index, axis in zip(indices, AXES))
    return expr(f"struct({level} AS level, {fields})")
